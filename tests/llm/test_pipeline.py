"""The stages of the pipeline on small tables, with made-up texts and a made-up credential."""

import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["ser", "gan", "dol", "fim", "rup"]}
SECRET = "password = hunter2hunter2"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, row long"  # the last two clash with names used inside


def prose(lang, seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = prose("aa", 999, 12)
    texts = [prose(("aa", "bb")[k % 2], k) for k in range(80)]
    texts += [texts[0], texts[1] + " ka", f"{prose('aa', 200)} {passage} {prose('aa', 201)}", f"{prose('bb', 202)} {SECRET} {prose('bb', 203)}",
              "kalomi", "dolser", "qxz vwj pqh yyx zzk wvb hhj xqy " * 5, "Слово за слово идёт по свету и не знает покоя", None, "", "12345 !?"]
    rows = [(k, t, ("aa", "bb")[k % 2] if k < 86 else None, "host", None if t is None else len(t), "x", 1) for k, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", passage), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_keeps_what_it_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, folder)
        assert rows.columns == docs.columns
        docs = corpus_pipeline.materialise(rows)
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
    assert kept["language"] == sorted([*range(86), 5, 5])  # noise, another language, null, empty and letterless texts go
    assert kept["near_duplicates"] == [k for k in range(86) if k not in (80, 81)]
    assert kept["decontamination"] == kept["secrets"] == [k for k in kept["near_duplicates"] if k != 82]
    redacted = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert "hunter2" not in redacted[83] and redacted[83].startswith(texts[83][:50])
    assert all(redacted[k] == texts[k] for k in redacted if k != 83)


def test_run_packs_every_kept_document(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0]).collect()
    assert {r["doc_id"] for r in packed} == set(range(86)) - {80, 81, 82}
    for sequence in {r["sequence_id"] for r in packed}:
        pieces = sorted((r["offset"], r["length"]) for r in packed if r["sequence_id"] == sequence)
        assert all(at == before + length for (before, length), (at, _) in zip(pieces, pieces[1:])) and sum(pieces[-1]) <= 4096
