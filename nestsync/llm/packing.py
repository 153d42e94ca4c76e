"""Best-fit decreasing packing of tokenised documents into fixed-length sequences.

Lengths are whole numbers up to the sequence length, so how many pieces have each
length - at most one count per possible length, whatever the corpus - decides
the whole packing. Best fit runs over those counts: pieces of one length are placed
together, and a segment tree over the remaining capacities finds the tightest open
sequence. The outcome is that of best-fit decreasing over all pieces at once. Pieces
then find their place by their rank among equally long ones.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestsync.llm.ranks import RunningRanks, first_ranks
from nestsync.llm.words import limit_batches
from nestsync.session import materialise

CACHE_BYTES = 64 << 20  # of words and their ids that a task remembers
AT_ONCE = 100  # words encoded in one call
CLOSING = ".,;:!?#*$%&|<>)"  # characters that may end a word and have ids of their own


class OpenSequences:
    """Segment tree over remaining capacities 0..most; each leaf tells whether a sequence with that much room is open."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.any = bytearray(2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] | self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least `length`."""
        at = length + self.leaves
        while not self.any[at]:
            while at & 1:  # a right child: what lies further right is beside an ancestor
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.any[2 * at])
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows are (first place in the order of falling length, length, first sequence,
    pieces for each sequence, offset of the first piece in its sequence).
    """
    tree, rooms, plan = OpenSequences(capacity), defaultdict(list), []
    sequences = place = 0

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            rooms[room].append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = rooms[room].pop()
                tree.set(room, bool(rooms[room]))
            each = min(room // length, left)
            used = min(n, left // each)
            plan.append((place, length, first, each, capacity - room))
            reopen(room - each * length, first, used)
            reopen(room, first + used, n - used)
            place += used * each
            left -= used * each
    return np.array(plan, np.int64).reshape(-1, 5)


class WordIds:
    """The ids of texts as little-endian unsigned 32-bit numbers, from words remembered during a task.

    Where a vocabulary drops white space, ignores case and takes punctuation apart from
    letters, a text's ids are those of its words and their closing punctuation in turn.
    With other vocabularies whole texts are encoded. Words of ASCII letters alone go straight to
    the vocabulary's model where it gives the same ids, since there is nothing to normalise or to take apart.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.bytes = 0
        self.by_word = bool(self.special) and self._whole("Some Wordings, one.") == b"".join(map(self._whole, ["some", "wordings", ",", "one", "."]))
        self.closing = "".join(c for c in CLOSING if self._whole(f"one{c}") == self._whole("one") + self._whole(c)).encode()
        self.model = self.tokenizer.model
        self.by_letters = self.by_word and all(self._letters(word) == self._whole(word.decode()) for word in (b"some", b"wordings", b"qzxwvkjy"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _letters(self, word: bytes) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word.decode())]).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Encode words together: a special token between them keeps them apart, which is faster than a call for each."""
        if self.by_letters:
            plain = {word: self._letters(word) for word in words if word.isalpha()}
            self.known.update(plain)
            self.bytes += sum(map(len, plain.values())) + sum(map(len, plain)) + 150 * len(plain)
            words = [word for word in words if word not in plain]
        mark = self.tokenizer.token_to_id(self.special[0])
        for k in range(0, len(words), AT_ONCE):
            part = words[k:k + AT_ONCE]
            data = self._whole(self.special[0].join(w.decode() for w in part))
            cuts = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == mark)).tolist()
            self.known.update(zip(part, [data[i:j] for i, j in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)])]))
            self.bytes += len(data) + sum(map(len, part)) + 150 * len(part)

    def __call__(self, text: str) -> bytes:
        lower = text.encode().lower()
        if not self.by_word or any(mark.encode().lower() in lower for mark in self.special):
            return self._whole(text)
        words = lower.split()
        new = set(words).difference(self.known)
        if new and self.bytes > CACHE_BYTES:
            self.known.clear()
            self.bytes, new = 0, set(words)
        closed = {}
        for word in new:
            bare = word.rstrip(self.closing)
            if bare != word and (bare[-1:].isalnum() or bare.decode()[-1:].isalpha()):
                closed[word] = bare, word[len(bare):]
        self._learn(list(new.difference(closed).union(*closed.values()).difference(self.known)))
        for word, (bare, closing) in closed.items():
            self.known[word] = self.known[bare] + self.known[closing]
            self.bytes += 2 * len(word) + len(self.known[word]) + 150
        return b"".join(map(self.known.__getitem__, words))


def _tokenised(tokenizer_json, capacity: int, end_id: int, with_ids: bool):
    """Cut each text's ids, with the end id, into pieces and number those of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task, ranks, word_ids = TaskContext.get().partitionId(), RunningRanks(capacity + 1), WordIds(tokenizer_json.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = word_ids(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else b""))
            row, piece, start, length, crc, ids = zip(*rows) if rows else [()] * 6
            length = np.array(length, np.int64)
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), task)), pa.array(ranks(length))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
            if with_ids:
                at = np.r_[0, np.cumsum(length)].astype(np.int32)
                columns.append(pa.ListArray.from_arrays(at, np.frombuffer(b"".join(ids), "<i4")))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _placed(plan, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_place, length, sequence, each, offset = plan.value.T
        for batch in batches:
            place = batch.column("place").to_numpy()
            move = np.searchsorted(first_place, place, "right") - 1
            nth = place - first_place[move]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence[move] + nth // each[move]),
                 pa.array(offset[move] + nth % each[move] * length[move])], names=[*columns, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as best fit finds.

    `docs` needs doc_id and text; other columns are ignored. A document is its ids
    and the end id; only one longer than a sequence is cut, into full pieces and a
    last, shorter one. Returns one row for each piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset (its place in the sequence), and ids if asked.

    A null or empty text is the end id alone. Rows without a doc_id and repeated rows
    are packed like others. No rows give no rows.
    """
    limit_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = "doc_id {}, piece int, start long, length long, ids_crc32 long".format(docs.schema["doc_id"].dataType.simpleString())
    extra = ", ids array<int>" if with_ids else ""
    pieces = materialise(docs.select("doc_id", "text").mapInArrow(
        _tokenised(tokenizer, capacity, end_id, with_ids), f"{fields}, task long, task_rank long{extra}"), "pieces")

    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row for each length at most
    shorter = np.cumsum([0, *(counts[length] for length in sorted(counts, reverse=True))])
    base = dict(zip(sorted(counts, reverse=True), shorter.tolist()))
    plan = docs.sparkSession.sparkContext.broadcast(best_fit_plan(counts, capacity))

    bases = docs.sparkSession.createDataFrame(list(base.items()), "length long, base long")
    first = first_ranks(pieces, "length").join(bases, "length").select("task", "length", (F.col("first_rank") + F.col("base")).alias("first_place"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    placed = pieces.join(first, ["task", "length"]).withColumn("place", F.col("first_place") + F.col("task_rank"))
    return placed.select(*columns, "place").mapInArrow(_placed(plan, columns), f"{fields}{extra}, sequence_id long, offset long")
