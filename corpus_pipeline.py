"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, location) and works on all rows that the stage before it
kept; `location` is the folder of parquet tables, for those that a stage needs besides.
All but the last return the columns of `docs`. `run` writes each stage's rows
to the shared checkpoint folder and reads them back, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestsync.llm.decontamination import find_passages
from nestsync.llm.jobs import table, tokenizer_file
from nestsync.llm.key_filter import split_by_key
from nestsync.llm.language import keep_known_languages, learn_languages
from nestsync.llm.near_duplicates import near_duplicates
from nestsync.llm.packing import pack_documents
from nestsync.llm.secret_scan import find_secrets, redact
from nestsync.session import materialise

KEY = ("doc_id", "text_key")  # tells rows apart; equal for repeated rows only


def _same(left: str, right: str):
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.xxhash64(f"{left}.text") == F.col(f"{right}.text_key"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `docs` whose key is not among the rejected ones; few others are shuffled for it."""
    rejected = materialise(rejected.select(*KEY), "rejected")
    listed, others = split_by_key(docs, F.xxhash64("doc_id", F.xxhash64("text")), rejected, F.xxhash64("doc_id", "text_key"))
    return others.union(listed.alias("d").join(rejected.alias("r"), _same("d", "r"), "left_anti"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop texts in no language that most documents are in: null ones, those without a letter, and noise."""
    return keep_known_languages(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more; of repeated rows one stays."""
    found = near_duplicates(docs, shingle_words=5, percent=80)
    keys = materialise(found.groupBy(*KEY).agg(F.max("representative").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1"), "duplicates")
    once = without(docs, keys)
    repeated = keys.where("stays")
    if repeated.isEmpty():
        return once
    several = docs.alias("d").join(repeated.alias("r"), _same("d", "r")).select("d.*")
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return without(docs, find_passages(docs, table(spark, location, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    found = materialise(find_secrets(docs).where("size(spans) > 0").dropDuplicates(list(KEY)), "secrets")
    both = docs.alias("d").join(found.alias("s"), _same("d", "s"), "left")
    text = F.when(F.col("s.spans").isNotNull(), redact(F.col("d.text"), F.col("s.spans"))).otherwise(F.col("d.text"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("s.spans").isNotNull(), F.char_length(text)).otherwise(F.col("d.n_chars"))} if "n_chars" in docs.columns else {})
    return both.select(*(changed.get(f.name, F.col(f"d.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document in sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), capacity=4096, end_id=1, with_ids=True)


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, location), name)
    return docs
