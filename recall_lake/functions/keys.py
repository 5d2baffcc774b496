"""Parse bronze object keys.

A bronze object key looks like
``<landing>/bronze/food/YYYY/MM/DD/recalls_<label>.json``: the date is the UTC
ingestion day and the label is ``daily_<start>_<end>``, ``<year>_full`` or a
clock time ``HHMM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BRONZE_PREFIX = "bronze/food/"
BATCH_SUFFIX = ".json"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_batch_key(key: Column | str) -> Column:
    """True for objects that are batches: keys ending with ``.json`` exactly."""
    return _col(key).endswith(BATCH_SUFFIX)


def ingest_date(key: Column | str) -> Column:
    """The ``YYYY/MM/DD`` segments right after ``bronze/food/`` as a date."""
    day = F.regexp_extract(_col(key), r"bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy/MM/dd"))


def batch_label(key: Column | str) -> Column:
    """The file name between ``recalls_`` and ``.json``; null for other names."""
    k = _col(key)
    return F.when(
        k.rlike(r"/recalls_[^/]*\.json$"),
        F.regexp_extract(k, r"/recalls_([^/]*)\.json$", 1),
    )


def landing(key: Column | str) -> Column:
    """The landing zone: the key's text before ``/bronze/food/``."""
    k = _col(key)
    return F.when(k.contains("/" + BRONZE_PREFIX), F.substring_index(k, "/" + BRONZE_PREFIX, 1))


def full_year(key: Column | str) -> Column:
    """Year of a ``recalls_<year>_full.json`` object, else null."""
    k = _col(key)
    return F.when(
        k.rlike(r"/recalls_[0-9]{4}_full\.json$"),
        F.regexp_extract(k, r"/recalls_([0-9]{4})_full\.json$", 1).cast("int"),
    )
