"""Fingerprints against plain counting, on made-up texts."""

import random
from collections import Counter

from nestsync.llm import fingerprints
from nestsync.llm.fingerprints import BUCKET_BITS, BUCKETS

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("ra", "le", "mi", "no", "su", "ta", "x")]
TEXTS = [" ".join(random.Random(k).choices(WORDS, k=n)) for k, n in enumerate((300, 300, 40, 5))] + ["", None, "a", "ab", "é", "x" * 3_000_000, "ÄÖ ü" * 90]


def quarters(text):
    """The quarter of each bucket's count, counted triplet by triplet."""
    data = (text or "").encode()
    counts = Counter((int.from_bytes(data[k:k + 3], "little") * 2654435761 % 2**32) >> (32 - BUCKET_BITS) for k in range(len(data) - 2))
    ordered = sorted(counts[b] for b in range(BUCKETS))
    cuts = [ordered[BUCKETS * k // 4 - 1] for k in (1, 2, 3)]
    return [sum(counts[b] > cut for cut in cuts) for b in range(BUCKETS)]


def read(fingerprint):
    bits = bin(int("1" + fingerprint[2:], 16))[3:]
    return [int(bits[k:k + 2], 2) for k in range(0, len(bits), 2)]


def test_quarters_match_plain_counts(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])], "doc_id long, text string")
    rows = fingerprints.fingerprint_documents(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert read(row["fingerprint"]) == quarters(TEXTS[row["doc_id"] or 0])
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_likeness_follows_shared_content(spark):
    text, other = TEXTS[0], TEXTS[1].upper()
    pairs = [(text, text), (text, text[:len(text) * 3 // 4] + other[:len(text) // 4]), (text, other), (text, ""), ("", ""), ("", None), ("ab", "a")]
    scored = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, a string, b string").select(
        "k", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("score"))
    score = [row["score"] for row in sorted(scored.collect())]
    assert score[0] == score[4] == score[5] == 1
    assert all(0 <= s <= 1 for s in score)
    assert score[1] > score[2] + 0.2 and score[2] > score[3]


def test_likeness_with_null_is_null(spark):
    one = spark.createDataFrame([("ab",)], "a string").select(fingerprints.fingerprint("a").alias("a"))
    assert one.select(fingerprints.likeness("a", fingerprints.F.lit(None).cast("string"))).first()[0] is None
