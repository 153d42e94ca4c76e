"""A chain of classifiers on made-up texts, some with made-up insults."""

import random

from pyspark.sql import functions as F

from nestsync.llm import toxicity

WORDS = [a + b + c for a in ("ba", "ce", "di", "fo") for b in ("ra", "le", "mi", "no", "su") for c in ("", "ta", "xo")]
INSULTS = [f"insult{k}" for k in range(30)]


def text(k):
    """A tenth of the texts hold one of 30 insults, each of them in one text of 300."""
    draw = random.Random(k)
    words = draw.choices(WORDS, k=60)
    if k % 10 == 0:
        words[draw.randrange(60)] = INSULTS[k // 10 % 30]
    return " ".join(words)


def test_rare_insults_are_caught_in_unseen_texts(spark):
    docs = spark.createDataFrame([(k, text(k)) for k in range(6000)], "doc_id long, text string")
    labels = docs.where("doc_id < 4500").select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    chain = toxicity.fit_chain(docs, labels, ["toxic"])
    unseen = toxicity.score_categories(docs.where("doc_id >= 4500"), chain, ["toxic"]).collect()
    caught = [r["toxic"] >= 0.5 for r in unseen if r["doc_id"] % 10 == 0]
    spared = [r["toxic"] < 0.5 for r in unseen if r["doc_id"] % 10]
    assert sum(caught) > 0.95 * len(caught) and sum(spared) > 0.99 * len(spared)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.score_categories(none, toxicity.fit_chain(none, none, ["toxic"]), ["toxic"]).collect() == []
