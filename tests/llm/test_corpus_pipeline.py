"""Every stage of the corpus pipeline on rows with nulls, repeats and clashing column names.

All texts and personal data here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline
from tillwise.llm.common import stored

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, spans string, n_words int, kept string, component_id int"


def prose(count):
    return " ".join(rng.choices(WORDS, k=count))


GOOD = [prose(90) for _ in range(600)]
PASSAGE = prose(60)


@pytest.fixture(scope="module")
def docs(spark):
    """Good texts, then one of each kind that a stage acts on, by id."""
    texts = dict(enumerate(GOOD)) | {1000: None, 1001: "", 1002: "too short", 1003: GOOD[3], 1004: f"{prose(50)} {PASSAGE} {prose(50)}",
                                     1005: f"{prose(50)} {PASSAGE} {prose(50)}", 1006: f"{prose(80)} someone@mail.example.com {prose(20)}"}
    rows = [(i, t, "en", "web", len(t or ""), 1, "spans", 2, "kept", 3) for i, t in texts.items()]
    return stored(spark.createDataFrame([*rows, rows[9], (None, prose(80), *[None] * 8)], SCHEMA).repartition(6), "documents")


def run(spark, docs, stage):
    """The stage's rows, planned for one core in its first scans and for many in later ones."""
    import tillwise.llm.common as common
    key, plan = "spark.sql.leafNodeDefaultParallelism", iter([1] + [64] * 100)
    write = common.stored

    def other_splits(df, name):
        out = write(df, name)
        spark.conf.set(key, next(plan))
        return out

    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    spark.conf.set(key, 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stored", other_splits)
        out = write(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""), "result")
    spark.conf.unset(key)
    spark.conf.unset("spark.sql.files.openCostInBytes")
    return out


def texts_by_id(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_low_quality_goes_and_all_else_stays(spark, docs):
    kept = run(spark, docs, "quality rules")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.text and len(r.text) > 9)


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    kept = run(spark, docs, "near duplicates")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and len(set(ids) & {3, 1003}) == len(set(ids) & {1000, 1001}) == 1
    assert set(ids) | {3, 1003, 1000, 1001} == set(texts_by_id(docs))


def test_later_copies_of_a_passage_go(spark, docs):
    left = run(spark, docs, "repeated passages")
    assert left.columns == docs.columns and left.count() == docs.count()
    before, after = texts_by_id(docs), texts_by_id(left)
    assert after.pop(1003) == "" and PASSAGE not in after[1005] and len(after.pop(1005).split()) == 100
    assert after == {i: t for i, t in before.items() if i not in (1003, 1005)}
    assert all(r.n_chars == len(r.text or "") for r in left.collect() if r.doc_id in (1003, 1005))


def test_only_personal_data_is_masked(spark, docs):
    masked = run(spark, docs, "personal data")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    want = {i: t and t.replace("someone@mail.example.com", "<email>") for i, t in texts_by_id(docs).items()}
    assert texts_by_id(masked) == want


def test_every_document_is_packed(spark, docs):
    packed = run(spark, docs, "best-fit packing").collect()
    assert sum(r.piece == 0 for r in packed) == docs.count() and all(r.sequence_id is not None for r in packed)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables_stay_empty(spark, docs, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, stored(docs.limit(0), "nothing"), "").collect() == []
