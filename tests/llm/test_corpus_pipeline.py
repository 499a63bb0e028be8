"""The corpus pipeline on a small folder of tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row int"
COMMON = {"en": "the and of with this that which from there were have been their would about".split(),
          "de": "der und das nicht mit eine auch werden ist sich noch wird einer aber durch".split()}
FOREIGN = "Nopea ruskea kettu hyppää laiskan koiran yli ja palaa sitten metsään nukkumaan aamuun asti koko perheen kanssa"
COPY, TOXIC, STRANGE, LONG = 7, 300, 400, 500


def prose(rng: random.Random, lang: str, n: int = 60) -> str:
    return " ".join(rng.choice(COMMON[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {i: (prose(rng, lang := ("en", "de")[i % 2]), lang) for i in range(240)}
    texts |= {TOXIC + i: (f"{prose(rng, 'en')} you worthless numbskull {prose(rng, 'en', 5)}", "en") for i in range(60)}
    labels = [(i, int(i >= TOXIC)) for i in texts]
    texts |= {STRANGE: (FOREIGN, None), STRANGE + 1: (None, "en"), STRANGE + 2: ("", None), STRANGE + 3: ("12 % 3", "de"),
              LONG: (prose(rng, "en", 60_000), None), LONG + 1: (texts[COPY][0].upper(), "de")}
    rows = [(i, text, lang, f"s{i % 3}" if i % 5 else None, None, 1) for i, (text, lang) in texts.items()]
    rows += [r for r in rows if r[0] == COPY] * 2  # repeated rows
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_removes_what_it_should_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = {r["doc_id"] for r in docs.collect()}

    clean = corpus_pipeline.drop_toxic(spark, docs, folder).cache()
    left = {r["doc_id"] for r in clean.collect()}
    assert clean.columns == docs.columns and held - left == set(range(TOXIC, TOXIC + 60))

    known = corpus_pipeline.drop_unknown_language(spark, clean, folder).cache()
    kept = {r["doc_id"]: r["lang"] for r in known.collect()}
    assert known.columns == docs.columns and left - set(kept) == set(range(STRANGE, STRANGE + 4))
    assert kept[LONG] == "en"

    single = corpus_pipeline.drop_near_duplicates(spark, known, folder)
    ids = [r["doc_id"] for r in single.collect()]
    assert single.columns == docs.columns and len(ids) == len(set(ids)) == len(kept) - 1
    assert len({COPY, LONG + 1} & set(ids)) == 1


def test_whole_pipeline_packs_what_is_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    used: dict[int, int] = {}
    for r in rows:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
    assert max(used.values()) <= 2048
    assert not {r["doc_id"] for r in rows} & {*range(TOXIC, TOXIC + 60), *range(STRANGE, STRANGE + 4)}


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
