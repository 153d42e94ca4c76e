"""Divergence of sources against plain Python, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from nestsync.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, value string"  # the last two clash with names used inside
WORDS = ["Wal", "fisch", "über", "Éa", "éa", "x", "don't", "a1b", "so-so", "漢字", "THE", "the"]


def made_up():
    draw = random.Random(8)
    texts = [(k, " ".join(draw.choices(WORDS[k % 5:], k=draw.randrange(1, 40))), ("xx", "yy", None, "xx")[k % 4], f"s{k % 7 % 5}", 1, "v") for k in range(120)]
    return [*texts, texts[0], (500, None, "xx", "silent", None, None), (501, "", "", None, None, None), (502, "once", "zz", "a", None, None),
            (503, "twice", "zz", "b", None, None), (None, "the " * 100_000, "xx", "s1", None, None)]


def expected(rows, most_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = set()
    for lang, used in docs.items():
        kept = [t for t, n in used.items() if n >= 3]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        def ranked(source, part, values, most):
            order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
            return {(lang, source, part, item, values[item], k + 1) for k, item in enumerate(order)}

        for source, count in sources.items():
            p, language = shares(count), shares(whole)
            pairs = {}
            for other in sources.keys() - {source}:
                q = shares(sources[other])
                pairs[other] = sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
            result |= ranked(source, "pair", pairs, None)
            result |= ranked(source, "term", {t: (p[t] - language[t]) ** 2 // language[t] for t in kept if count[t] and p[t] > language[t]}, most_terms)
    return result


def test_audit_matches_plain_counts(spark):
    rows = made_up()
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), most_terms=4).collect()
    assert {tuple(r) for r in found} == expected(rows, 4) and len(found) == len(expected(rows, 4))


def test_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_give_the_sum_over_all_terms():
    draw = np.random.Generator(np.random.PCG64(2))
    table, lengths, of = draw.integers(0, 3, (50, 4)), draw.integers(1, 9, 50), [900, 1000, 1100, 7]
    values = source_divergence.pair_values(table, lengths, of)
    p = [[1 + 10**9 * (int(n) + 1) // of[k] for n in table[:, k]] for k in range(4)]
    for a in range(4):
        for b in range(4):
            assert values[a, b] == sum((x - y) ** 2 // y * int(m) for x, y, m in zip(p[a], p[b], lengths))


def test_shares_of_very_large_counts():
    n, of = 3 * 10**12 + 7, 4 * 10**12 + 9
    assert source_divergence.shares(np.array([n]), of).tolist() == [1 + 10**9 * (n + 1) // of]
