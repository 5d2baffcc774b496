"""Version history helpers against a brute-force walk over sorted copies."""

from recall_lake.operators import history
from recall_lake.schemas import VALUE_FIELDS

SCHEMA = "recall_number string, source_key string, source_pos bigint, " + ", ".join(f"{f} string" for f in VALUE_FIELDS)


def make(spark, rows):
    full = []
    for key, obj, pos, status in rows:
        values = dict.fromkeys(VALUE_FIELDS)
        values["status"] = status
        full.append((key, f"s3://z/bronze/food/2026/01/{obj:02d}/recalls_x.json", pos, *[values[f] for f in VALUE_FIELDS]))
    return spark.createDataFrame(full, SCHEMA)


ROWS = [
    ("A", 1, 0, "Ongoing"), ("A", 1, 5, "Ongoing"), ("A", 2, 0, "Completed"), ("A", 3, 1, "Ongoing"),
    ("A", 3, 2, None), ("B", 2, 3, "Ongoing"), ("B", 4, 0, "Ongoing"),
]


def brute_force_changes(rows):
    out = []
    by_key = {}
    for key, obj, pos, status in sorted(rows, key=lambda r: (r[0], f"{r[1]:02d}", r[2])):
        prev = by_key.get(key)
        if prev is not None and prev != status:
            out.append((key, "status", obj, pos, prev, status))
        by_key[key] = status
    return sorted(out, key=repr)


def test_field_changes_match_brute_force(spark):
    got = history.field_changes(make(spark, ROWS)).collect()
    got = sorted(((r.recall_number, r.field, int(r.source_key.split("/")[-2]), r.source_pos, r.old_value, r.new_value) for r in got), key=repr)
    assert got == brute_force_changes(ROWS)


def test_successive_states(spark):
    got = history.successive_states(make(spark, ROWS)).orderBy("recall_number", "version").collect()
    assert [(r.recall_number, r.version, r.status, r.is_current) for r in got] == [
        ("A", 1, "Ongoing", False), ("A", 2, "Completed", False), ("A", 3, "Ongoing", False), ("A", 4, None, True),
        ("B", 1, "Ongoing", True),
    ]
    assert str(got[0].valid_to) == "2026-01-02"
