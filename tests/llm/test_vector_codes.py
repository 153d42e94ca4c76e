"""Vector codes against an exhaustive search in plain Python, on made-up vectors."""

import math
import random

import numpy as np

from nestsync.llm import vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, code string"  # the last clashes with a column of the result


def made_up(n, size=8):
    draw = random.Random(5)
    return [(k, [round(draw.gauss(k % 5 / 4, 0.2), 3) for _ in range(size)], (0, 0, 0, 1, None)[k % 5], "x") for k in range(n)]


def nearest(book, part):
    distances = [sum((a - b) ** 2 for a, b in zip(entry, part)) for entry in book]
    return distances.index(min(distances)), min(distances)


def expected(rows, parts, entries, rounds):
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, *_ in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            near = {i: nearest(books[p], cut[i][p])[0] for i in cut}
            groups = [[cut[i][p] for i in cut if near[i] == e] for e in range(len(books[p]))]
            books[p] = [[sum(x) // len(g) for x in zip(*g)] if g else books[p][e] for e, g in enumerate(groups)]
    found = {i: [nearest(books[p], cut[i][p]) for p in range(parts)] for i in cut}
    return {i: ("".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}, [x for book in books for entry in book for x in entry]


def test_codes_match_exhaustive_search(spark):
    rows = made_up(400)
    odd = [(900, None, 1, None), (901, [1.0] * 7 + [None], 1, None), (902, [float("nan")] * 8, 1, None), (903, [float("inf")] * 8, 1, None),
           (904, [1.0] * 16, 1, None), (905, [1e30] * 8, 1, None), (906, [], 1, None)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3), parts=2, entries=16, rounds=6)
    found = vector_codes.with_label_error(coded).collect()
    codes, components = expected(rows, 2, 16, 6)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes and len(found) == len(rows)
    assert books.ravel().tolist() == components
    labels = {i: label for i, _, label, _ in rows}
    for row in found:
        assert row["label_error"] == sum(error for i, (_, error) in codes.items() if labels[i] == row["label"])


def test_few_repeated_and_no_vectors(spark):
    few = [(1, [1.0] * 8, None, None), (1, [1.0] * 8, None, None), (None, [2.0] * 8, None, None)]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(few, SCHEMA))
    assert [r["error"] for r in vector_codes.with_label_error(coded).collect()] == [0, 0, 0]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(coded).collect() == [] and books.size == 0


def test_candidates_hold_every_entry_within_the_radius():
    draw = np.random.Generator(np.random.PCG64(3))
    entries, rows = draw.integers(-50, 50, (64, 3)), draw.integers(-60, 60, (500, 3))
    book = vector_codes.SlicedCodebook.build(entries)
    mask = book.candidates(rows, np.full(500, 20))
    within = (np.abs(rows[:, None] - entries) <= 20).all(axis=2)
    assert all((int(m) >> e & 1) == within[k, e] for k, m in enumerate(mask) for e in range(64))
