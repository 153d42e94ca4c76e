"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Every distinct shingle set gets 160 minima. Runs of five form 32 band keys;
   of each minimum only two bits are kept, packed into five longs.
2. Sets that share a band key are compared with the one of them that meets the most
   others over all bands, so copies of a text are compared with that text.
   The bit counts of two packed signatures, corrected for chance matches,
   estimate their similarity and drop pairs that are clearly apart; the rest are
   confirmed on the whole sets.
3. Where the sets of a bucket are not all in one component yet, the missing comparisons
   are made in blocks that give links only. So no bucket or partner is capped, and
   the pairs of a bucket are never listed.

Two sets at exactly the threshold of 0.8 share no band key with a probability of
3 in a million; closer ones are safer still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestsync.llm.components import connected_components
from nestsync.llm.words import hashed_words, limit_batches, mix, shingles
from nestsync.session import materialise

BANDS, ROWS, KEPT_BITS = 32, 5, 2
BLOCK = 1000  # sets of each side that are compared in one go
SALTS = 32  # tasks that share the members of one group when they learn its smallest document
FILTER_WORDS = 1 << 19  # longs in the bitmap that picks texts before they are joined
MINIMA = BANDS * ROWS
LONGS = MINIMA * KEPT_BITS // 64
_random = np.random.Generator(np.random.PCG64(11))
FLIPS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set (values[start:next start], none empty) its minimum under every hash function."""
    found = np.empty((len(starts), MINIMA), np.uint64)
    scratch = np.empty_like(values)
    for k in range(MINIMA):
        np.bitwise_xor(values, FLIPS[k], out=scratch)
        np.multiply(scratch, FACTORS[k], out=scratch)
        found[:, k] = np.minimum.reduceat(scratch, starts)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band: equal where all its minima are."""
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + found[:, k::ROWS])
    return key.view(np.int64)


def packed_bits(found: np.ndarray) -> np.ndarray:
    """The kept bits of all minima, 32 minima to a long."""
    bits = mix(found) & np.uint64((1 << KEPT_BITS) - 1)
    shifts = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)
    return (bits.reshape(len(found), LONGS, -1) << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingles of each row, slice by slice."""
    for _, _, words, rows in hashed_words(column):
        values, at = shingles(words, rows, size)
        yield [np.unique(values[i:j]) for i, j in zip(at[:-1], at[1:])]


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch.column("text"), size):
                n = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(n)
                marks = np.zeros((len(sets), 2), np.int64)
                bands, bits = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), LONGS), np.int64)
                if len(full):
                    found = minima(np.concatenate([sets[i] for i in full]), np.concatenate([[0], np.cumsum(n[full])[:-1]]))
                    bands[full], bits[full] = band_keys(found), packed_bits(found)
                    marks[full] = np.frombuffer(b"".join(
                        hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest() for i in full), np.int64).reshape(-1, 2)
                part = batch.slice(done, len(sets))
                done += len(sets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(n), pa.array(marks[:, 0].copy()),
                     pa.array(marks[:, 1].copy()), _lists(bands), _lists(bits)], schema=schema)

    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch.column("text"), size):
                at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64) if at[-1] else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(done, len(sets)), pa.ListArray.from_arrays(at, values)],
                                                 names=["node", "shingles"])
                done += len(sets)

    return run


def least_matches(percent: int) -> int:
    """Matching signature places below which a pair at the threshold practically never falls."""
    chance = 1 / (1 << KEPT_BITS)
    share = percent / 100 * (1 - chance) + chance
    return int(MINIMA * share - 5.5 * (MINIMA * share * (1 - share)) ** 0.5)


def _may_be_near(a: str, b: str, percent: int) -> Column:
    """Both sizes and the signatures' matching places allow the asked similarity."""
    places = [F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k]) for k in range(LONGS)]
    apart = sum((F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))) for x in places), F.lit(0))
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (100 * small >= percent * large) & (MINIMA - apart >= least_matches(percent))


def _likely(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of `docs` that may be among those asked, told by a bitmap of their hashed keys.

    The bitmap has at most FILTER_WORDS rows whatever is asked, so it can be broadcast. It spares
    most other texts the shuffle of the join that follows; the more is asked, the fewer it spares.
    """
    place = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))")
    bitmap = asked.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = docs.select("*", place.alias("place"), word).join(F.broadcast(bitmap), "word")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns)


def _with_sets(asked: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the asked nodes, from their whole texts."""
    asked = materialise(nodes.join(asked.distinct(), "node").select("node", "doc_id", "text_key"), "asked")
    texts = _likely(docs, asked).alias("d").join(asked.alias("n"), (F.col("d.text_key") == F.col("n.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")))
    return materialise(texts.select("node", "text").mapInArrow(_whole_sets(size), "node long, shingles array<long>").dropDuplicates(["node"]), "sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose whole shingle sets are as similar as asked."""
    pairs = materialise(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    sets = _with_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs, size)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _links_in_block(percent: int):
    """Compare the asking sets of a block with its others; one link to each component is enough."""
    def run(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy().astype(bool)
        node, component = block.column("node").to_numpy(), block.column("component").to_numpy()
        lists = block.column("shingles").combine_chunks()
        values, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        at = np.r_[0, np.cumsum(size)]
        others = np.flatnonzero(~asks)
        found = np.concatenate([np.zeros(0, np.int64), *(values[at[i]:at[i + 1]] for i in others)])
        order = np.argsort(found)
        owner, found = np.repeat(np.arange(len(others)), size[others])[order], found[order]
        links = []
        for i in np.flatnonzero(asks):
            own = values[at[i]:at[i + 1]]
            first, last = np.searchsorted(found, own), np.searchsorted(found, own, "right")
            n = last - first
            places = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            shared = np.bincount(owner[places], minlength=len(others))
            near = others[(100 + percent) * shared >= percent * (size[i] + size[others])]
            near = near[component[near] != component[i]]
            links += [(node[i], node[j]) for j in near[np.unique(component[near], return_index=True)[1]]]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def _missing_links(placed: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets that share a bucket but no component yet.

    Of each centre's buckets, the sets outside the centre's component ask all others. Both
    sides are cut into blocks that meet pairwise, so neither a group nor its pairs ever
    come together: only links leave a block.
    """
    open_buckets = placed.groupBy("band").agg(F.count("*").alias("n"), F.max("outside").alias("open")).where("open and n > 2").select("band")
    rest = materialise(placed.join(open_buckets, "band").where("node <> centre").select("centre", "node", "component", "outside").distinct(), "open")
    if rest.isEmpty():
        return rest.selectExpr("node a", "node b")
    blocks = rest.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("of_others"), F.ceil(F.count_if("outside") / BLOCK).alias("of_asking")).where("of_asking > 0")
    rest = rest.join(blocks, "centre")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = rest.where("outside").select("centre", own("of_asking").alias("x"), every("of_others").alias("y"), "node", "component", F.lit(True).alias("asks"))
    others = rest.select("centre", every("of_asking").alias("x"), own("of_others").alias("y"), "node", "component", F.lit(False).alias("asks"))
    both = asking.union(others).join(_with_sets(rest.select("node"), nodes, docs, size), "node")
    return both.groupBy("centre", "x", "y").applyInArrow(_links_in_block(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by `percent` of their union or more.

    `docs` needs doc_id (long) and text; other columns are ignored. Returns one row
    for each input row: doc_id, text_key (a hash that tells apart rows of one
    doc_id), n_shingles, component_id (the smallest doc_id reachable over links,
    its own included), kept (doc_id = component_id) and representative (true for
    exactly one row of each group, one with the smallest doc_id).

    A text without words, or null, has no shingles and no links, and represents itself. A row without a
    doc_id is linked like others and kept only if nothing it reaches has a doc_id.
    Repeated rows are all returned alike. No rows give no rows.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    rows = materialise(docs.mapInArrow(
        _signatures(shingle_words), "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")

    equal = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    equal = materialise(equal, "equal-sets")
    nodes = materialise(rows.join(equal.select("node"), F.col("row") == F.col("node")).select(
        "node", "doc_id", "text_key", "n_shingles", "bits", "bands"), "distinct-sets")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialise(banded.join(buckets, "band"), "buckets")
    nodes = nodes.drop("bands")

    meets = members.groupBy("node").agg(F.sum("size").alias("meets"))  # a text that others were made from meets the most
    centres = members.join(meets, "node").groupBy("band").agg(F.max(F.struct("meets", "node")).alias("most")).select("band", F.col("most.node").alias("centre"))
    members = materialise(members.select("band", "node").join(centres, "band"), "centred")
    stars = members.where("node <> centre").select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    stars = (stars.join(nodes.select(F.col("node").alias("a"), F.struct("n_shingles", "bits").alias("x")), "a")
             .join(nodes.select(F.col("node").alias("b"), F.struct("n_shingles", "bits").alias("y")), "b")
             .where(_may_be_near("x", "y", percent)).select("a", "b"))
    linked = connected_components(_confirmed(stars, nodes, docs, shingle_words, percent))

    placed = members.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    centres = placed.where("node = centre").select("band", F.col("component").alias("main"))
    placed = materialise(placed.join(centres, "band").withColumn("outside", F.expr("component <> main")), "placed")
    more = _missing_links(placed, nodes, docs, shingle_words, percent)
    joined = connected_components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    groups = equal.join(joined, "node", "left")
    least = groups.where("component is not null").groupBy("component").agg(F.min("least").alias("group_least"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    groups = groups.withColumn("component", F.coalesce("component", "node")).withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS)))
    groups = groups.join(least, ["component", "salt"], "left").withColumn("least", F.coalesce("group_least", "least"))
    groups = groups.select("set_a", "set_b", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("first_row"))
    found = rows.select("row", "doc_id", "text_key", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
                        ((F.col("n_shingles") == 0) | (F.col("row") == F.col("first_row"))).alias("representative"))
