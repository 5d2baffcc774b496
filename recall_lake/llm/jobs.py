"""The operators over a folder of tables: each job takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recall_lake.llm import byte_bpe, exact_dedup, language, packing, repeated_spans, secret_scan, sharding, shingle_join, token_counts, token_files, vector_dedup, whitening
from recall_lake.session import work_dir

# One document in so many is held out when a language model is trained.
HOLD_OUT = 5


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, base))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for it, texts compared without white space."""
    return exact_dedup.find_copies(documents(spark, base))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids to ORC files and locate each document in them."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, base), path)
    return token_files.token_index(spark, path)


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text decoded from them."""
    coded = byte_bpe.round_trip(documents(spark, base))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many unigram pieces each document has."""
    return token_counts.count_tokens(documents(spark, base))


def held_out(id_col: str) -> Column:
    """Whether a document stays out of training, by the checksum of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(HOLD_OUT)) == 0, F.lit(True))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = documents(spark, base)
    model = language.train(docs.where(~held_out("doc_id")))
    return language.identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents spread over 24 shards of near equal bytes."""
    placed = sharding.shard_documents(documents(spark, base), work_dir(spark, "slot_map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Every key-like run of characters in the documents, and whether it is a secret."""
    found = secret_scan.scan(documents(spark, base))
    return found.select("doc_id", "word", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret", *secret_scan.FEATURES)


def shingle_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share at least 85 per cent of their four-word shingles."""
    return shingle_join.near_duplicate_classes(documents(spark, base), words=4, percent=85)


def vector_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Classes of embeddings of one label with a cosine of at least 0.98."""
    return vector_dedup.near_duplicates(spark.read.parquet(f"{base}/embeddings.parquet"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their eight strongest uncorrelated directions, each of unit variance."""
    found = whitening.whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that also start elsewhere."""
    found = repeated_spans.find_repeats(documents(spark, base))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
