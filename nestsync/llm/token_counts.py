"""Count greedy word pieces with a linear longest-match automaton.

The vocabulary is a trie over bytes. Each node also has a failure link, the node from
which matching goes on once no longer piece can match, and the number of pieces that
are complete by then. A word's pieces are so counted in one pass over its bytes,
without building them or starting again at a piece's end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nestsync.llm.words import hash_spans, slices, text_bytes, word_bounds

SYMBOLS = 256
LONG_WORD = 256  # bytes from which a word is counted on its own


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_pieces(tokenizer_file: str, end_of_word: str = "</w>") -> list[bytes]:
    """The distinct pieces of a byte-level vocabulary, without the mark of those that end a word."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    alphabet = byte_alphabet()
    pieces = {piece.removesuffix(end_of_word) for piece in vocabulary}
    return sorted(bytes(alphabet[c] for c in piece) for piece in pieces if piece and all(c in alphabet for c in piece))


class LongestMatch:
    """The automaton; `count` takes whole words, all of a batch in step."""

    def __init__(self, pieces: list[bytes]) -> None:
        child: dict[int, int] = {}
        depth, is_piece, parent, symbol = [0], [False], [0], [0]
        for piece in pieces:
            node = 0
            for s in piece:
                key = node * SYMBOLS + s
                if key not in child:
                    child[key] = len(depth)
                    depth.append(depth[node] + 1)
                    is_piece.append(False)
                    parent.append(node)
                    symbol.append(s)
                node = child[key]
            is_piece[node] = True
        fail, done = [-1] * len(depth), [0] * len(depth)
        for node in sorted(range(1, len(depth)), key=depth.__getitem__):
            if is_piece[node]:
                fail[node], done[node] = 0, 1
                continue
            up, popped = fail[parent[node]], done[parent[node]]
            while up >= 0 and up * SYMBOLS + symbol[node] not in child:
                popped, up = popped + done[up], fail[up]
            if up >= 0:
                fail[node], done[node] = child[up * SYMBOLS + symbol[node]], popped
        keys = np.array(sorted(child), np.int64)
        self.keys, self.nodes = keys, np.array([child[k] for k in keys.tolist()], np.int64)
        self.fail, self.done = np.array(fail, np.int64), np.array(done, np.int64)

    def _step(self, node: np.ndarray, symbol: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Read one symbol in each word; -1 is the node of a word that the vocabulary can't spell."""
        node = node.copy()
        left = np.flatnonzero(node >= 0)
        while len(left):
            key = node[left] * SYMBOLS + symbol[left]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            node[left[found]] = self.nodes[at[found]]
            left = left[~found]
            pieces[left] += self.done[node[left]]
            node[left] = self.fail[node[left]]
            left = left[node[left] >= 0]
        return node

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end]; 1 for a word that the vocabulary can't spell."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those still read are the first ones
        starts, length = starts[order], (ends - starts)[order]
        node, pieces = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for k in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -k, "left"))  # words that have a byte k
            node[:n] = self._step(node[:n], data[starts[:n] + k].astype(np.int64), pieces[:n])
        while (node > 0).any():
            at = np.flatnonzero(node > 0)
            pieces[at] += self.done[node[at]]
            node[at] = self.fail[node[at]]
        result = np.empty(len(order), np.int64)
        result[order] = np.where(node < 0, 1, pieces)
        return result

    def count_long(self, word: bytes) -> int:
        """The same for one word, byte by byte."""
        if not hasattr(self, "child"):
            self.child = dict(zip(self.keys.tolist(), self.nodes.tolist()))
            self.fails, self.dones = self.fail.tolist(), self.done.tolist()
        node = pieces = 0
        for s in word:
            while (to := self.child.get(node * SYMBOLS + s)) is None:
                pieces += self.dones[node]
                node = self.fails[node]
                if node < 0:
                    return 1
            node = to
        while node > 0:
            pieces += self.dones[node]
            node = self.fails[node]
        return 1 if node < 0 else pieces


def _counted(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = automaton.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            words, pieces = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, last in slices(offsets, 1 << 22):
                part = data[offsets[first]:offsets[last]]
                part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
                starts, ends, rows = word_bounds(part, offsets[first:last + 1] - offsets[first])
                _, sample, which = np.unique(hash_spans(part, starts, ends), return_index=True, return_inverse=True)
                count = np.zeros(len(sample), np.int64)
                short = ends[sample] - starts[sample] < LONG_WORD
                count[short] = match.count(part, starts[sample[short]], ends[sample[short]])
                for k in np.flatnonzero(~short):
                    count[k] = match.count_long(part[starts[sample[k]]:ends[sample[k]]].tobytes())
                total = np.r_[0, np.cumsum(count[which])]
                words[first:last], pieces[first:last] = np.diff(rows), np.diff(total[rows])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(pieces)], names=["doc_id", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document, by greedy longest match.

    Words are runs of characters other than ASCII white space; A-Z count as a-z. The
    vocabulary is that of a byte-level tokenizer file; a piece may stand anywhere in a
    word, also one that the file marks as word-final. `docs` needs doc_id and text; other columns are ignored.

    A null or empty text has no words and no tokens. A word that the vocabulary can't
    spell counts as one token. Repeated rows and rows without a doc_id are counted like
    others. No rows give no rows.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LongestMatch(read_pieces(tokenizer_file)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_counted(automaton), f"doc_id {kind}, n_words long, n_tokens long")
