"""Keyword hazard rules: terms, case, precedence, near misses, empty and null text.

All reason texts here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from recall_lake.functions import hazard


def label(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "reason string")
    rows = df.select(
        hazard.classify("reason").alias("c"),
        hazard.is_allergen("reason").alias("a"),
        hazard.is_pathogen("reason").alias("p"),
        hazard.is_foreign_material("reason").alias("f"),
    ).collect()
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("term", hazard.ALLERGEN_TERMS)
def test_every_allergen_term(spark, term):
    assert label(spark, [f"Label {term.upper()} milk"])[0][:2] == ("allergen", True)


@pytest.mark.parametrize("term", hazard.PATHOGEN_TERMS)
def test_every_pathogen_term(spark, term):
    assert label(spark, [f"Sample positive for {term.title()}"])[0][0] == "pathogen"


@pytest.mark.parametrize("term", hazard.FOREIGN_MATERIAL_TERMS)
def test_every_foreign_material_term(spark, term):
    assert label(spark, [f"Pieces of {term} found"])[0][0] == "foreign_material"


def test_precedence_and_substrings(spark):
    rows = label(
        spark,
        [
            "Listeria found; also undeclared egg",  # allergen beats pathogen
            "Norovirus in glass jars",  # pathogen beats foreign material
            "Heavy metals above limit",  # substring inside a word
            "Fiberglass strands",
            "no salmonella found",  # no negation handling
            "Possible E.coli",  # near miss: no space after the dot
            "ex coli",
            "",
            None,
            "Held above safe temperature",
        ],
    )
    assert [r[0] for r in rows] == [
        "allergen", "pathogen", "foreign_material", "foreign_material", "pathogen",
        "other", "other", "other", "other", "other",
    ]
    # Null text: every flag is false, and the label is 'other'.
    assert rows[8] == ("other", False, False, False)


def test_dot_is_literal(spark):
    assert label(spark, ["e: coli", "eX coli"])[0][0] == "other"
    assert label(spark, ["E. COLI O157"])[0][0] == "pathogen"


def test_normalize_label(spark):
    df = spark.createDataFrame([(" Foreign material ",), ("PATHOGEN",)], "x string")
    assert [r[0] for r in df.select(hazard.normalize_label("x")).collect()] == ["foreign_material", "pathogen"]


def test_rules_build_one_expression(spark):
    df = spark.createDataFrame([("undeclared",)], "r string").select(hazard.classify(F.col("r")).alias("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
