"""Score categories of unwanted text with a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which words a text has
and the log-odds that the models before it gave, so a later category can lean on an
earlier one. While fitting, those log-odds come from models that haven't seen the
text (out-of-fold), as they will when unseen texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestsync.llm.words import IS_LETTER_OR_DIGIT, hashed_words

BUCKETS = 1 << 18
FOLDS = 3
STRENGTHS = (0.25, 0.08, 0.025)  # penalties to choose from, for one text; n texts need a penalty smaller by the root of n


def word_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets of the distinct words, the rows' offsets among them), slice by slice."""
    for first, last, words, rows in hashed_words(column, IS_LETTER_OR_DIGIT):
        row = np.repeat(np.arange(last - first, dtype=np.int64), np.diff(rows))
        pairs = np.unique(row * BUCKETS + (words >> np.uint64(46)).astype(np.int64))
        yield pairs % BUCKETS, np.searchsorted(pairs, np.arange(last - first + 1, dtype=np.int64) * BUCKETS)


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of values[at[i]:at[i + 1]] for each i."""
    return np.diff(np.r_[0.0, np.cumsum(values)][at])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One category's model: a weight for each word bucket and for each earlier category's log-odds."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def log_odds(self, buckets: np.ndarray, at: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return self.bias + sums(self.words[buckets], at) + earlier @ self.earlier


def fit_link(buckets: np.ndarray, at: np.ndarray, earlier: np.ndarray, wanted: np.ndarray, strength: float) -> Link:
    """Choose the words with a clear say under a strong penalty, then weigh those alone under a weak one."""
    chosen = _descend(buckets, at, earlier, wanted, strength / len(wanted) ** 0.5, 80).words[buckets] != 0
    return _descend(buckets[chosen], np.r_[0, np.cumsum(chosen)][at], earlier, wanted, 0.00005, 400)


def folds(n: int) -> np.ndarray:
    """A fold for each of n texts, free of any order among them."""
    return np.random.Generator(np.random.PCG64(n)).permutation(n) % FOLDS


def best_strength(buckets: np.ndarray, at: np.ndarray, earlier: np.ndarray, wanted: np.ndarray) -> float:
    """The strength whose model, fitted without the last fold, gives that fold's labels the highest likelihood."""
    fold = folds(len(wanted))
    if len(wanted) < 2 * FOLDS:
        return STRENGTHS[0]
    seen, rest = (np.flatnonzero(x) for x in (fold != FOLDS - 1, fold == FOLDS - 1))
    loss = []
    for strength in STRENGTHS:
        odds = fit_link(*_rows(buckets, at, seen), earlier[seen], wanted[seen], strength).log_odds(*_rows(buckets, at, rest), earlier[rest])
        loss.append(np.logaddexp(0, np.where(wanted[rest] > 0, -odds, odds)).mean())
    return STRENGTHS[int(np.argmin(loss))]


def _descend(buckets: np.ndarray, at: np.ndarray, earlier: np.ndarray, wanted: np.ndarray, penalty: float, steps: int) -> Link:
    """Logistic regression with an L1 penalty on the words' weights, by accelerated proximal steps."""
    names, buckets = np.unique(buckets, return_inverse=True)
    n, width = len(wanted), np.diff(at)
    row = np.repeat(np.arange(n), width)
    reach = width + np.abs(earlier).sum(axis=1) + 1  # bounds the curvature, so every weight has its own safe step
    step = 4 * n / np.bincount(buckets, reach[row], len(names))
    step_earlier = 4 * n / ((np.abs(earlier) * reach[:, None]).sum(axis=0) + 1e-9)
    words, known, bias = np.zeros(len(names)), np.zeros(earlier.shape[1]), 0.0
    ahead, ahead_known, ahead_bias, pace = words, known, bias, 1.0
    for _ in range(steps):
        off = sigmoid(ahead_bias + sums(ahead[buckets], at) + earlier @ ahead_known) - wanted
        moved = ahead - step * np.bincount(buckets, off[row], len(names)) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - penalty * step, 0)
        new_known = ahead_known - earlier.T @ off / n * step_earlier
        new_bias = ahead_bias - off.mean() * 4 / reach.mean()
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        push = (pace - 1) / next_pace
        ahead, ahead_known, ahead_bias = new + push * (new - words), new_known + push * (new_known - known), new_bias + push * (new_bias - bias)
        words, known, bias, pace = new, new_known, new_bias, next_pace
    weights = np.zeros(BUCKETS)
    weights[names] = words
    return Link(weights, known, bias)


def fit_links(buckets: np.ndarray, at: np.ndarray, labels: np.ndarray) -> list[Link]:
    """One link for each column of `labels`, in order."""
    chain, earlier = [], np.zeros((len(labels), 0))
    fold = folds(len(labels))
    for k in range(labels.shape[1]):
        strength = best_strength(buckets, at, earlier, labels[:, k])
        chain.append(fit_link(buckets, at, earlier, labels[:, k], strength))
        if k + 1 == labels.shape[1]:
            break
        unseen = np.zeros(len(labels))
        for f in range(FOLDS):
            seen, rest = (_rows(buckets, at, np.flatnonzero(x)) for x in (fold != f, fold == f))
            unseen[fold == f] = fit_link(*seen, earlier[fold != f], labels[fold != f, k], strength).log_odds(*rest, earlier[fold == f])
        earlier = np.column_stack([earlier, unseen])
    return chain


def _rows(buckets: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [buckets[at[i]:at[i + 1]] for i in rows]
    return np.concatenate([np.zeros(0, np.int64), *parts]), np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for buckets, at in word_sets(batch.column("text")):
            columns = [c.slice(done, len(at) - 1) for c in batch.columns[:-1]]
            done += len(at) - 1
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(at.astype(np.int32), buckets.astype(np.int32))],
                                             names=[*batch.schema.names[:-1], "words"])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], most_texts: int = 6000) -> list[Link]:
    """Fit a chain over 0/1 columns of `labels`, in the given order.

    About `most_texts` labelled documents are used, whole ones, chosen by a hash of doc_id; all
    if there are fewer. Rows with a null id, text or label are left out; of repeated
    labels the largest counts. Without any labelled text every score is one half.
    """
    labels = labels.groupBy("doc_id").agg(*(F.max(c).cast("double").alias(c) for c in categories)).dropna()
    share = min(1.0, most_texts / max(labels.count(), 1))
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("toxicity sample")), 11) / F.lit(float(1 << 53))) < share
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(labels.where(drawn)), "doc_id")  # bounded by most_texts
    kinds = "".join(f"{c} double, " for c in categories)
    rows = (texts.select("doc_id", *categories, "text").mapInArrow(_features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}words array<int>")
            .toArrow().sort_by("doc_id"))
    if not len(rows):
        return [Link(np.zeros(BUCKETS), np.zeros(k), 0.0) for k in range(len(categories))]
    words = rows.column("words").combine_chunks()
    at = np.r_[0, np.cumsum(words.value_lengths().to_numpy())].astype(np.int64)
    return fit_links(words.flatten().to_numpy().astype(np.int64), at, np.column_stack([rows.column(c).to_numpy() for c in categories]))


def _scored(chain, categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for buckets, at in word_sets(batch.column("text")):
                odds = np.zeros((len(at) - 1, 0))
                for link in chain.value:
                    odds = np.column_stack([odds, link.log_odds(buckets, at, odds)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(at) - 1), *(pa.array(sigmoid(odds[:, k])) for k in range(odds.shape[1]))],
                                                 names=["doc_id", *categories])
                done += len(at) - 1

    return run


def score_categories(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """doc_id and a probability for each category, for every document's whole text.

    A null or empty text is scored as one without words. Repeated rows are scored alike;
    a row without a doc_id is scored too. No rows give no rows.
    """
    kinds = ", ".join(f"{c} double" for c in categories)
    return docs.select("doc_id", "text").mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(chain), categories),
                                                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")
