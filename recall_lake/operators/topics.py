"""Topics of free-text reasons with Spark ML's LDA.

Texts are split into terms, common English stop words are removed, and the
term counts feed an online LDA.  Each topic is described by its heaviest
terms and by the number of texts whose strongest topic it is.  Texts without
any term of the vocabulary have no topic and are counted apart.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import text
from recall_lake.session import stored

TOPICS = 6
VOCABULARY = 2000
TOP_TERMS = 8
SEED = 7


def text_topics(docs: DataFrame, column: str, k: int = TOPICS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``topic, top_terms, texts`` for the texts in ``column``; a null topic counts those without one."""
    tokens = docs.where(F.col(column).isNotNull()).select(text.terms(column).alias("_terms"))
    cleaned = StopWordsRemover(inputCol="_terms", outputCol="_words").transform(tokens)
    vectorizer = CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=VOCABULARY, minDF=2.0).fit(cleaned)
    vocabulary = vectorizer.vocabulary
    schema = "topic int, top_terms array<string>, texts bigint"
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], schema)
    vectors = stored(vectorizer.transform(cleaned).select("_counts"), "term_counts")
    has_terms = F.exists(vector_to_array("_counts"), lambda count: count > 0)
    counted = vectors.where(has_terms)
    # Every text takes part in every iteration.
    model = LDA(
        k=k, maxIter=30, seed=SEED, optimizer="online", subsamplingRate=1.0, featuresCol="_counts"
    ).fit(counted)
    # The vocabulary is bounded by VOCABULARY entries, so it travels with the plan.
    words = F.array(*[F.lit(w) for w in vocabulary])
    described = model.describeTopics(top_terms).select(
        F.col("topic").cast("int").alias("topic"),
        F.transform("termIndices", lambda i: F.element_at(words, i + 1)).alias("top_terms"),
    )
    weights = vector_to_array(F.col("topicDistribution"))
    strongest = model.transform(counted).select(
        (F.array_position(weights, F.array_max(weights)) - 1).cast("int").alias("topic")
    )
    sizes = strongest.groupBy("topic").agg(F.count(F.lit(1)).alias("texts"))
    without = vectors.where(~has_terms).agg(F.count(F.lit(1)).alias("texts")).select(
        F.lit(None).cast("int").alias("topic"), F.array().cast("array<string>").alias("top_terms"), "texts"
    )
    return described.join(sizes, "topic", "left").select(
        "topic", "top_terms", F.coalesce("texts", F.lit(0)).cast("bigint").alias("texts")
    ).unionByName(without)
