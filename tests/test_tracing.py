"""Barcodes and time to termination on small invented recalls."""

from recall_lake.plans import tracing
from recall_lake.schemas import RECORD_FIELDS

SCHEMA = "source_key string, source_pos bigint, event_id bigint, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
OBJECT = "s3://z/bronze/food/2026/01/31/recalls_x.json"


def make(spark, rows):
    full = [(OBJECT, k, k, *[row.get(f) for f in RECORD_FIELDS]) for k, row in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_barcodes(spark):
    texts = {
        "A": "upc 012345678905, UPC012345678905 and UPC 1234567890123",
        "B": "UPC   012345678905UPC 999999999999",
        "C": "UPC: 012345678905; 999999999999",
        "N/A": "Upc 999999999999",
    }
    rows = [{"recall_number": key, "product_description": text, "status": "Ongoing"} for key, text in texts.items()]
    got = {row.upc: (row.recalls, row.recall_numbers, row.ongoing) for row in tracing.upc_recall_index(make(spark, rows)).collect()}
    assert got == {"012345678905": (2, ["A", "B"], 2), "999999999999": (2, ["B", "N/A"], 2)}


def test_open_recalls_count_as_at_risk(spark):
    ends = ["20260111", "20260121", None, "20260121"]
    rows = [{"recall_number": str(k), "report_date": "20260101", "termination_date": end} for k, end in enumerate(ends)]
    got = tracing.time_to_termination(make(spark, rows)).orderBy("days").collect()
    assert [(row.days, row.at_risk, row.ended, round(row.open_share, 6)) for row in got] == [(10, 4, 1, 0.75), (20, 3, 2, 0.25)]
