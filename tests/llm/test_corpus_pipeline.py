"""Each stage of the corpus pipeline on documents that its own test makes up."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string"
WORDS = "the cat sat on a mat and then it went out to see what the old dog had found under that big tree".split()


def prose(seed, words=80):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) for _ in range(words))


def kept(stage, spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted((row.doc_id, row.text) for row in found.collect())


def test_language_stage_drops_letter_salad_and_keeps_short_prose(spark):
    dice = random.Random(1)
    salad = " ".join("".join(dice.choice("bcdfghjklmnpqrstvwxz") for _ in range(7)) for _ in range(60))
    clean = [(k, prose(k), "en") for k in range(60)] + [(60, "the old dog", None), (61, prose(3), "en"), (61, prose(3), "en")]
    odd = [(70, salad, None), (71, None, "en"), (72, "", None), (73, "12 34 !", "en")]
    assert kept(pipeline.keep_known_language, spark, clean + odd) == sorted((k, text) for k, text, _ in clean)


def test_language_stage_keeps_all_letters_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "привет", None), (3, "...", None)]
    assert kept(pipeline.keep_known_language, spark, rows) == [(1, "some words"), (2, "привет")]


def test_exact_stage_keeps_one_row_of_each_text(spark):
    rows = [(1, "a b", "en"), (1, "a b", "en"), (2, "a  b", "en"), (3, "c", "en"), (3, "d", "en"), (None, None, None), (None, "", "en")]
    found = kept(pipeline.keep_one_copy, spark, [row for row in rows if row[0] is not None])
    assert found == [(2, "a  b"), (3, "c"), (3, "d")]
    nulls = pipeline.keep_one_copy(spark, spark.createDataFrame(rows, SCHEMA), "").where("doc_id IS NULL")
    assert nulls.count() == 1


def test_exact_stage_moves_whole_texts_twice_at_most(spark):
    """Once to compare them and once to choose the row that stays."""
    docs = spark.createDataFrame([(1, "a", "en")], SCHEMA)
    plan = pipeline.keep_one_copy(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [digest") == 1
    found = pipeline.keep_one_copy(spark, docs, "")._jdf.queryExecution().sparkPlan().toString()
    assert found.count("Window [row_number") == 1 and "windowspecdefinition(_copy" in found


def test_similar_stage_keeps_one_of_each_group(spark):
    rows = [(1, prose(1, 200), "en"), (2, prose(1, 200) + " end", "en"), (3, prose(2, 200), "en"), (4, "", "en")]
    assert [k for k, _ in kept(pipeline.keep_one_of_similar, spark, rows)] == [1, 3, 4]


def test_secret_stage_needs_no_other_columns(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = [(k, prose(k), "en") for k in range(30)] + [(40, f"{prose(40)} token: {key} end", "en"), (41, None, None)]
    found = dict(kept(pipeline.redact_secrets, spark, rows[:-1]))
    assert key not in found[40] and all(found[k] == prose(k) for k in range(30))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
