"""Schemas of the raw record, the batch envelope and the current-state table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven declared fields of a raw recall record, in schema order.
RECORD_FIELDS = (
    "recall_number",
    "status",
    "state",
    "classification",
    "recalling_firm",
    "product_description",
    "reason_for_recall",
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "termination_date",
)
KEY = "recall_number"
# The ten record fields other than the key.
VALUE_FIELDS = tuple(f for f in RECORD_FIELDS if f != KEY)
# Columns of the current-state (silver) table, in order.
SILVER_COLUMNS = RECORD_FIELDS + ("hazard_category",)
# Columns that record where a copy came from.
SOURCE_COLUMNS = ("source_key", "source_pos")

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("last_updated", T.StringType(), True),
                    T.StructField(
                        "results",
                        T.StructType(
                            [
                                T.StructField("skip", T.LongType(), True),
                                T.StructField("limit", T.LongType(), True),
                                T.StructField("total", T.LongType(), True),
                            ]
                        ),
                        True,
                    ),
                ]
            ),
            True,
        ),
        T.StructField("results", T.ArrayType(RECORD_SCHEMA, True), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), f != KEY) for f in RECORD_FIELDS[:7]]
    + [T.StructField(f, T.DateType(), True) for f in RECORD_FIELDS[7:]]
    + [T.StructField("hazard_category", T.StringType(), False)]
)
