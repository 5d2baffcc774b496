"""Topics: texts without any vocabulary term are counted apart."""

from recall_lake.operators.topics import text_topics


def test_texts_without_terms_have_no_topic(spark):
    # Reasons made up for the test; words that occur once are not in the vocabulary.
    rows = [("mould found inside bottles",)] * 10 + [("label printed wrongly",)] * 10 + [(f"single{chr(97 + k)}",) for k in range(20)]
    found = text_topics(spark.createDataFrame(rows, "reason string"), "reason", k=2).collect()
    assert {row.topic: row.texts for row in found}[None] == 20
    assert sum(row.texts for row in found) == 40
