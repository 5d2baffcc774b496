"""Text helpers: term extraction and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def terms(text: Column | str) -> Column:
    """Array of terms of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)


def name_key(name: Column | str) -> Column:
    """Lower-case a name and drop every character that is not a letter or digit."""
    return F.regexp_replace(F.lower(_col(name)), NOT_LETTER_OR_DIGIT, "")
