"""Strict ``yyyyMMdd`` date parsing.

The feed writes dates as eight-digit text.  A value is a date only when it is
exactly eight ASCII digits forming a real proleptic Gregorian date with a year
from 0001 to 9999; everything else (null, '', 'N/A', '20150230', '2016-05-04',
'2026923', padded text) becomes null, or fails the job in strict mode.
"""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FIELDS = (
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "termination_date",
)

_EIGHT_DIGITS = re.compile(r"[0-9]{8}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eight_digits(text: Column | str) -> Column:
    t = _col(text)
    return (F.length(t) == 8) & t.rlike("^[0-9]{8}$") & (F.substring(t, 1, 4) != "0000")


def parse_yyyymmdd(text: Column | str, strict: bool = False, field: str = "date") -> Column:
    """Parse ``yyyyMMdd`` text to a date; null when it does not parse.

    With ``strict=True`` a non-null text that does not parse raises an error
    that fails the job, naming the field and the value.
    """
    t = _col(text)
    parsed = F.when(is_eight_digits(t), F.try_to_date(t, "yyyyMMdd"))
    if not strict:
        return parsed
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {field}: '"), t, F.lit("'"))),
    ).otherwise(parsed)


def parse_dates(df, fields=DATE_FIELDS, strict: bool = False):
    """Replace the given text date columns by parsed dates, in place."""
    return df.withColumns({f: parse_yyyymmdd(f, strict=strict, field=f) for f in fields})


def check_day_argument(day: str) -> date:
    """Validate a ``yyyyMMdd`` day argument before any data is read."""
    if not isinstance(day, str) or not _EIGHT_DIGITS.fullmatch(day):
        raise ValueError(f"day must be eight digits yyyyMMdd, got {day!r}")
    try:
        parsed = datetime.strptime(day, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"day is not a real date: {day!r}") from exc
    return parsed
