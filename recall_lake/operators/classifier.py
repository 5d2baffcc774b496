"""Learn hazard categories from reviewed recalls and predict one for every recall.

Features come from the recall's own text only: hashed TF-IDF terms of the
reason and product description, plus the three keyword-rule flags computed
from the reason.  A multinomial logistic regression is trained with Spark ML
on reviewed recalls outside a hash-chosen hold-out share, so the split does
not depend on row order or partitioning, and agreement with the reviews is
measured on the held-out recalls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import hazard
from recall_lake.functions.text import NOT_LETTER_OR_DIGIT
from recall_lake.schemas import KEY

HOLDOUT_PERCENT = 20
SPLIT_SEED = 17
HASH_FEATURES = 1 << 12
REG_PARAM = 0.1


def _with_features_input(silver: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("reason_for_recall", F.lit("")), F.coalesce("product_description", F.lit("")))
    return silver.select(
        KEY,
        text.alias("_text"),
        hazard.is_allergen("reason_for_recall").cast("double").alias("_allergen"),
        hazard.is_pathogen("reason_for_recall").cast("double").alias("_pathogen"),
        hazard.is_foreign_material("reason_for_recall").cast("double").alias("_foreign"),
    )


def is_holdout(key: str = KEY, percent: int = HOLDOUT_PERCENT, seed: int = SPLIT_SEED):
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100)) < percent


def train_and_predict(silver: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (predictions for every recall, one-row held-out agreement).

    ``labels`` holds ``recall_number`` and a normalised ``label``.
    """
    inputs = _with_features_input(silver)
    labelled = inputs.join(labels.where(F.col("label").isin(*hazard.CATEGORIES)), KEY)
    # Reviewed recalls are a small share of all recalls; caching them keeps the
    # optimiser's passes from re-deriving the current state each iteration.
    train = labelled.where(~is_holdout()).cache()
    indexer = StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=NOT_LETTER_OR_DIGIT + "+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        VectorAssembler(inputCols=["_tfidf", "_allergen", "_pathogen", "_foreign"], outputCol="_features"),
        indexer,
        LogisticRegression(
            featuresCol="_features", labelCol="_y", maxIter=50, regParam=REG_PARAM, family="multinomial"
        ),
    ]
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    index_labels = model.stages[4].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=index_labels)
    scored = to_label.transform(model.transform(inputs.withColumn("label", F.lit(index_labels[0]))))
    predictions = scored.select(KEY, "predicted_category")
    held = labelled.where(is_holdout()).select(KEY, "label").join(predictions, KEY)
    agreement = held.agg(
        F.count(F.lit(1)).alias("holdout_recalls"),
        F.avg((F.col("label") == F.col("predicted_category")).cast("double")).alias("agreement"),
    )
    return predictions, agreement
