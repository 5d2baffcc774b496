"""Exact de-duplication of texts that stays even when one text fills much of the table.

Each task first combines the copies it holds, so of one text no more rows than
there are tasks meet under its digest, and a text is moved once.  Both steps group
by the whole normalised text beside the digest, so two texts that share a digest
are never taken for copies.  The way back is salted: a document looks up its class
under its own salt, so no task meets all the copies of one text.  It carries a
second, independent hash of the text in place of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that do not count when texts are compared.
WHITE_SPACE = "\t\n\x0b\x0c\r "
SALTS = 16


def normalised(text_col: str) -> Column:
    """The text without white space; null counts as empty."""
    return reduce(lambda text, mark: F.replace(text, F.lit(mark), F.lit("")), WHITE_SPACE, F.coalesce(F.col(text_col), F.lit("")))


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("binary"), 256))


def find_copies(
    docs: DataFrame,
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the copy that stays for it.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the one with the most characters before normalisation stays, then the
    smallest id.  Null and empty texts are copies of each other.  A repeated id
    counts as often as it occurs.  Other columns are ignored.
    """
    content = normalised(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("characters"),
        content.alias("content"),
        digest(content).alias("digest"),
        F.xxhash64(content).alias("mark"),
        F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int").alias("salt"),
    )
    best = F.min(F.struct((-F.col("characters")).alias("order"), F.col("doc_id")))
    classes = rows.groupBy("digest", "mark", "content").agg(
        best.alias("best"), F.count(F.lit(1)).alias("group_size"), F.collect_set("salt").alias("salts")
    )
    found = classes.select(
        "digest", "mark", F.explode("salts").alias("salt"), F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    return (
        rows.select("doc_id", "digest", "mark", "salt")
        .join(found, ["digest", "mark", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
