"""Turn the raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  All but the last
return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recall_lake.llm import exact_dedup, language, packing, secret_scan, shingle_join
from recall_lake.session import stored, work_dir


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those less than half as like any known language as clean ones are.

    Where no document has a language, none can be learnt, and all with letters stay.
    """
    with_letters = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.train(docs)
    if not model.languages:
        return with_letters
    found = stored(language.identify(docs, model, keep=("lang",)), "document_languages")
    known = found.where(F.col("score") > language.usual_score(found) / 2)
    return _keep(with_letters, known.select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside; of repeated rows one stays, too."""
    # One key of id and text, which null ids have too: the texts are moved once, for the join and the choice.
    key = lambda sha256: F.concat_ws(" ", sha256, F.col("doc_id").cast("string")).alias("_copy")
    kept = exact_dedup.find_copies(docs).where("kept").select(key(F.col("text_sha256"))).distinct()
    rows = docs.select("*", key(F.sha2(exact_dedup.normalised("text").cast("binary"), 256))).join(kept, "_copy", "left_semi")
    longest = F.row_number().over(Window.partitionBy("_copy").orderBy(F.length("text").desc()))
    return rows.withColumn("_row", longest).where("_row = 1").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 per cent the same.

    Different texts that share an id stay or go together.
    """
    classes = shingle_join.near_duplicate_classes(docs)
    return _keep(docs, classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew; every document stays."""
    clean = secret_scan.redact(docs, secret_scan.scan(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("_kept"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


STAGES = [
    ("language", keep_known_language),
    ("exact_copies", keep_one_copy),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored in the shared work folder and read again."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
