"""One (spark, location) job for each operator, over the tables in a folder of parquet files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestsync.llm import decontamination, language, near_duplicates, packing, pseudonyms, quality, secret_scan, sharding, source_divergence, token_counts, toxicity, vector_codes

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its group of near-duplicates: two-word shingles that overlap by 80 % or more."""
    return near_duplicates.near_duplicates(table(spark, location, "documents"), shingle_words=2, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Words and greedy word pieces of every document, to size a training run."""
    return token_counts.count_tokens(table(spark, location, "documents"), tokenizer_file())


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard once a region with a seventeenth is added."""
    tree = sharding.even_tree(16)
    return sharding.assign_shards(table(spark, location, "documents"), tree, sharding.with_region(tree, "added", {"rack": {16: 1.0}}))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's probability of low quality and, building on it, of toxicity."""
    docs, labels = table(spark, location, "documents"), table(spark, location, "labels")
    categories = ["low_quality", "toxic"]
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = toxicity.score_categories(docs, toxicity.fit_chain(docs, labels, categories), categories)
    return scores.select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"), (F.col("toxic") >= 0.5).alias("toxic"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the number of its words that lie in passages of benchmark items."""
    found = decontamination.find_passages(table(spark, location, "documents"), table(spark, location, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, location, "documents"), tokenizer_file(), capacity=4096, end_id=1)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.predict_languages(table(spark, location, "documents"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document, and whether it is worth keeping."""
    return quality.apply_quality_rules(table(spark, location, "documents"), with_text=False)


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """The credentials in every document: counts, spans, and a digest of those of the three basic kinds."""
    found = secret_scan.find_secrets(table(spark, location, "documents"))
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def pseudonymised_documents(spark: SparkSession, location: str, key: str | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms.

    The key is a secret of at most 64 bytes: give it, or set PSEUDONYM_KEY. Without either, a fresh one is
    drawn, and pseudonyms are equal within this run only.
    """
    return pseudonyms.pseudonymise(table(spark, location, "documents"), key or os.environ.get("PSEUDONYM_KEY") or os.urandom(16).hex())


def source_audit(spark: SparkSession, location: str) -> DataFrame:
    """How far every source's vocabulary lies from the other sources of its language, and the terms that set it apart."""
    return source_divergence.audit_sources(table(spark, location, "documents"))


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding as a code of 8 bytes, with its error, that of its label, and a digest of the codebooks."""
    vectors = table(spark, location, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes.compress_vectors(vectors)
    digest = F.lit(vector_codes.codebook_digest(books))
    return vector_codes.with_label_error(coded).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
