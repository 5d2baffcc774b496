"""Force raw records onto the declared eleven-field record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.schemas import KEY, RECORD_FIELDS, SOURCE_COLUMNS


def require_key(column: str = KEY):
    """The key column, or an error that fails the job when a row lacks it."""
    c = F.col(column)
    return F.when(
        c.isNull(), F.raise_error(F.lit(f"record without {column}: the load is aborted"))
    ).otherwise(c)


def conform_records(df: DataFrame, keep=SOURCE_COLUMNS) -> DataFrame:
    """Keep the columns in ``keep`` that exist, then the eleven record fields as text.

    Extra fields are dropped, absent ones become null, and a null key fails the
    whole job instead of being skipped.  Nothing is filtered.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in keep if c in present]
    for field in RECORD_FIELDS:
        if field == KEY:
            cols.append(require_key(field).cast("string").alias(field))
        elif field in present:
            cols.append(F.col(field).cast("string").alias(field))
        else:
            cols.append(F.lit(None).cast("string").alias(field))
    return df.select(*cols)
