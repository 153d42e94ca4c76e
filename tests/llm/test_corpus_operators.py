"""Corpus operators against plain Python on small, made-up rows, odd ones included.

Credentials, personal data and insults in these texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from nestsync.llm import decontamination, language, near_duplicates, packing, pseudonyms, quality, secret_scan, sharding, token_counts, toxicity
from nestsync.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score double, row long"  # the last two clash with names used inside
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("ra", "le", "mi", "no", "su", "ta", "x")]
BASE = " ".join(random.Random(1).choices(WORDS, k=300))
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [
    BASE, BASE, BASE.replace(WORDS[0], "changed", 1), BASE.upper(), " ".join(random.Random(2).choices(WORDS, k=300)),
    "", None, "word", "word", "two words", " \n\t ", "É " * 40, f"before {PASSAGE.upper()}! after", "1234 5678",
    'token = "abcdef123456" and secret: ab, then AKIA' + "Z" * 16 + " " + "0123456789abcdef" * 2, "x" * 50_000, BASE + "\n" + " again and again" * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "xx" if k % 2 else None, "host", 0.5, 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, BASE, None, None, None, None), (None, None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect() if r["doc_id"] is not None}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(docs, size):
    sets = [shingles(t, size) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(docs, size, 80).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None} == {k: (len(sets[k]), group[k]) for k in range(len(TEXTS))}
    assert sum(r["representative"] for r in rows if r["component_id"] == 0) == 1


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(k, k + 1) for k in range(40)]
    links = spark.createDataFrame([*path, *((100, 100 + k) for k in range(1, 200))], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 300)}


def test_token_counts_match_greedy_longest_match(docs, tokenizer):
    pieces = set(token_counts.read_pieces(tokenizer))
    longest = max(map(len, pieces))

    def count(word):
        at = n = 0
        while at < len(word):
            at = max(end for end in range(at + 1, min(len(word), at + longest) + 1) if word[at:end] in pieces)
            n += 1
        return n

    for k, r in by_id(token_counts.count_tokens(docs, tokenizer)).items():
        words = (TEXTS[k] or "").encode().lower().split()
        assert (r["n_words"], r["n_tokens"]) == (len(words), sum([count(w) for w in words]))


def test_long_and_unspellable_words():
    match = token_counts.LongestMatch([b"a", b"ab", b"b", b"abcd"])
    words = [b"abcabab", b"ab", b"abcd", b"abz", b"abab" * 100]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    assert match.count(data, np.r_[0, ends[:-1]], ends).tolist() == [match.count_long(w) for w in words] == [1, 1, 1, 1, 200]


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(16)
    rows = sharding.assign_shards(spark.range(4000).selectExpr("id doc_id", "'é' text"), tree, sharding.with_region(tree, "new", {"r": {16: 1.0}})).toPandas()
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {16}
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert rows.groupby("shard").size().between(180, 320).all() and set(rows["size"]) == {3}


def test_odd_rows_are_sharded(docs):
    assert sharding.assign_shards(docs, sharding.even_tree(5)).count() == docs.count()


def test_packing_covers_every_id_in_order(docs, tokenizer):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs, tokenizer, capacity=64, with_ids=True).toPandas()
    known = Tokenizer.from_file(tokenizer)
    for k in range(1, len(TEXTS)):
        ids = np.concatenate(rows[rows.doc_id == k].sort_values("piece").ids.tolist())
        assert ids.tolist() == [*known.encode(TEXTS[k] or "", add_special_tokens=False).ids, 1]
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert g.offset.tolist() == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 64


def test_plain_words_skip_normalising(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        word_ids = packing.WordIds(file.read())
    text = "Some café*** wordings, 5% (of) ciónjaos&&& it's a_b... don't|> «so»!? x<> Ünd) e\u0301#"
    assert word_ids(text) == word_ids._whole(text)
    expected = word_ids._whole("Plain Unseen wordings")
    word_ids._whole = None  # a call would fail
    assert word_ids("Plain Unseen wordings") == expected


def test_plan_needs_as_many_sequences_as_best_fit_one_by_one():
    lengths = random.Random(3).choices(range(1, 101), k=3000)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - length)
    plan = packing.best_fit_plan(dict(Counter(lengths)), 100)
    last = np.r_[plan[1:, 0], len(lengths)] - plan[:, 0]
    assert max(plan[:, 2] + -(-last // plan[:, 3])) == len(rooms)


def test_toxic_words_are_learned(spark):
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choices(WORDS, k=40)) + (" moron!" if k % 5 == 0 else ""), int(k % 5 == 0), int(k % 3 == 0)) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, short int")
    chain = toxicity.fit_chain(table.where("doc_id < 600"), table.drop("text"), ["short", "toxic"])
    scored = toxicity.score_categories(table.where("doc_id >= 600"), chain, ["short", "toxic"]).collect()
    assert all((r["toxic"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored)


def test_odd_rows_are_scored_without_labels(docs, spark):
    chain = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert {r["toxic"] for r in toxicity.score_categories(docs, chain, ["toxic"]).collect()} == {0.5}


def test_benchmark_passages(docs, spark):
    items = spark.createDataFrame([("a", PASSAGE), ("b", "eight, nine ten"), ("c", None), (None, "word"), ("d", "never there at all")], "item_id string, text string")
    found = by_id(decontamination.find_passages(docs, items))
    assert (found[12]["n_words"], found[12]["n_hit"], found[12]["items"]) == (14, 12, ["a", "b"])
    assert (found[7]["n_hit"], found[7]["n_items"]) == (1, 0)
    assert {k for k, r in found.items() if r["contaminated"]} == {7, 8, 12}
    assert by_id(decontamination.find_passages(docs, items.limit(0)))[12]["n_hit"] == 0


def passages_by_hand(text, items, size=10):
    """(words, words hit, sorted ids) by comparing every run of words."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(item_id)
    return len(own), len(hit), sorted(ids)


def test_passages_match_a_comparison_of_every_run(spark):
    """Texts of two words repeat shingles in all ways, so most windows are nearly but not quite there."""
    draw = random.Random(5)
    make = lambda n: " ".join(draw.choice(["\u00c9f", "7"]) for _ in range(n))
    items = [(f"i{k}", make(n)) for k, n in enumerate([1, 2, 3, 9, 10, 11, 14, 30, 0, 12])] + [("i10", None), ("i11", "never seen here")]
    items[0] = ("i0", "rare")
    items[1], items[2] = ("i1", "7 rare"), ("i2", "rare 7 rare")
    texts = [make(draw.randrange(0, 60)) for _ in range(60)] + [items[7][1], f"{make(5)}, {items[6][1].upper()}!", "7 rare 7 rare", "RARE", "", None]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    found = decontamination.find_passages(docs.union(docs.where("doc_id = 60")), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == passages_by_hand(texts[row["doc_id"]], items)
        assert row["n_items"] == len(row["items"]) and row["contaminated"] == (row["n_hit"] > 0)
    assert sum(0 < row["n_hit"] for row in found) > 20


def test_languages_of_unseen_texts(spark):
    draw = random.Random(5)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["kaksi", "yksi", "kolme", "nelja"]}
    rows = [(k, " ".join(draw.choices(words[lang], k=20)), lang) for k in range(300) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "aa"), (None, "yksi kaksi", "aa")], "doc_id long, text string, lang string")
    found = language.predict_languages(table).collect()
    assert len(found) == 303
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in found if r["doc_id"] is not None and r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (900, 901)} == {"und"}


def test_more_languages_than_bits_in_a_number(spark):
    draw = random.Random(10)
    words = {f"l{k}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for k in range(130)}
    rows = [(k, " ".join(draw.choices(words[lang], k=20)), lang) for k, lang in enumerate(list(words) * 8)]
    found = language.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {k: lang for k, _, lang in rows}


def test_quality_statistics_and_boilerplate(docs, spark):
    for k, r in by_id(quality.apply_quality_rules(docs)).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[k] or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = {run for run, n in Counter(runs).items() if n > 1}
        covered = {at + i for at, run in enumerate(runs) if run in often for i in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    draw = random.Random(6)
    notice = " ".join(WORDS)
    pages = [(k, notice + "\n" + " ".join(draw.choices(WORDS, k=60 if k else 10)), "host") for k in range(30)]
    kept = by_id(quality.apply_quality_rules(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert [k for k, r in kept.items() if not r["kept"]] == [0]


def test_a_notice_is_boilerplate_on_a_host_of_any_size(spark):
    draw = random.Random(7)
    notice = " ".join(WORDS * 2)
    pages = [(k, f"page {k} " + " ".join(draw.choices(WORDS, k=5)) + ("\n" + notice if k < 66 and k % 3 == 0 else ""), f"host {k % 3 and k % 50}") for k in range(7200)]
    found = by_id(quality.apply_quality_rules(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert {k for k, r in found.items() if r["n_boilerplate_words"]} == set(range(0, 66, 3))


def test_boilerplate_lines_are_taken_off_the_text(spark):
    draw = random.Random(8)
    bodies = [" ".join(draw.choices(WORDS, k=60)) for _ in range(30)]
    pages = [(k, f"Home | About {k}\n\n  {body}\n \nall rights reserved\n\tlast {body[::-1]}\n", "host") for k, body in enumerate(bodies)]
    found = by_id(quality.apply_quality_rules(spark.createDataFrame([*pages, (98, None, "host"), (99, "\n \n", "host")], "doc_id long, text string, source string")))
    assert {k: r["text"] for k, r in found.items()} == {k: f"\n  {body}\n \n\tlast {body[::-1]}\n" for k, body in enumerate(bodies)} | {98: None, 99: "\n \n"}
    assert all(r["n_words"] - r["n_boilerplate_words"] == len((r["text"] or "").split()) for r in found.values())


def test_secrets_match_plain_search(docs):
    for k, r in by_id(secret_scan.find_secrets(docs)).items():
        want = sorted((m.start(), place, rule.kind, m.end()) for place, rule in enumerate(secret_scan.RULES, 1)
                      for m in re.finditer(rule.pattern, TEXTS[k] or "") if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in r["spans"]] == want
        assert len(want) == (3 if k == 14 else 0)


def test_private_keys_are_redacted_whole(spark):
    draw = random.Random(9)  # these keys are random letters, made up for the test
    lines = ["".join(draw.choices("ABCDEFghijkl0123456789+/", k=n)) for n in (64, 64, 64, 9)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    body = "\n".join(lines)
    texts = {f"a {begin}\n{body}\n{end} b": "a [SECRET] b", f"a {begin}\r\n{head}{body}\n{end} b": "a [SECRET] b",
             f"a {begin}\n{body}\nnot the key": "a [SECRET]\nnot the key", f"a {begin}\n{head}{body}": "a [SECRET]",
             f"a {begin} {' '.join(lines[:3])} b": "a [SECRET] b", "a " + f"{begin}\n{body}\n{end}".replace("\n", "\\n") + " b": "a [SECRET] b",
             f"a {begin}\n{body}\n\nthen {begin}\n{body}\n{end} b": "a [SECRET]\n\nthen [SECRET] b", f"the line {begin} starts a key": "the line [SECRET] starts a key",
             f"a {begin}\n" + "\n".join(lines[:3] * 5000) + f"\n{end} b": "a [SECRET] b"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).join(docs, "doc_id")
    assert {r["doc_id"]: r["new"] for r in found.select("doc_id", secret_scan.redact(found["text"], found["spans"]).alias("new")).collect()} == dict(enumerate(texts.values()))


def test_pseudonyms_keep_format_and_link_values():
    key = b"a key"
    assert sorted(pseudonyms.permute(k, 1000, key, "x") for k in range(1000)) == list(range(1000))
    text = "card 4111 1111 1111 1111, not 4111111111111112; born 1980-02-29, call +1 (202) 555-0143, 10.0.0.1, 999.1.1.1, ann.lee9@mail.example.com"
    new, found = pseudonyms.pseudonymise_text(text, key)
    assert found == {"card": 1, "date": 1, "phone": 1, "ip": 1, "email": 1, "ssn": 0}
    assert "4111111111111112" in new and "999.1.1.1" in new and "ann.lee9" not in new
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})", new)[1].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise_text("again 4111111111111111", key)[0] == f"again {card}"


def test_month_first_dates_and_plain_phone_numbers_are_replaced():
    key = b"a key"
    new, found = pseudonyms.pseudonymise_text("on 12/31/1999 or 31/12/1999, not 13/13/1999 or 02/30/2000, 202-555-0143 202-555-0144, part 123-456-7890-12", key)
    assert (found["date"], found["phone"]) == (2, 2) and "13/13/1999 or 02/30/2000" in new and new.endswith("part 123-456-7890-12")
    assert re.fullmatch(r"on (\d\d/\d\d/\d{4}) or \1, .*, \d{3}-\d{3}-\d{4} \d{3}-\d{3}-\d{4}, .*", new)
    assert not any(value in new for value in ("12/31/1999", "31/12/1999", "555-0143", "555-0144"))
    days = [f"{month:02}/{day}/{year}" for year in range(1990, 2000) for month in range(1, 13) for day in range(13, 29)]
    assert len({pseudonyms.pseudonym("date", day, key) for day in days}) == len(days)


def test_odd_rows_are_pseudonymised(docs):
    assert pseudonyms.pseudonymise(docs, "k").count() == docs.count()


@pytest.mark.parametrize("stage", range(5))
def test_pipeline_stages_take_empty_and_odd_tables(docs, spark, tmp_path, stage):
    import corpus_pipeline

    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    name, run = corpus_pipeline.STAGES[stage]
    assert run(spark, docs.limit(0), str(tmp_path)).count() == 0
    result = run(spark, docs, str(tmp_path))
    kept = result.count()
    assert name == "packing" or result.columns == docs.columns
    texts = [r["text"] for r in result.collect()] if name != "packing" else []
    if name == "near_duplicates":
        assert texts.count(BASE) + texts.count(BASE.upper()) + texts.count(TEXTS[2]) == 1
    if name == "decontamination":
        assert TEXTS[12] not in texts and kept == docs.count() - 1
    if name == "secrets":
        assert kept == docs.count() and any(t and t.startswith("[SECRET]") and "AKIA" not in t for t in texts)
