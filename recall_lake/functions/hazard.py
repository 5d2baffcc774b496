"""Keyword rules that label a recall's hazard from its reason text.

Matching is by plain substring on the lower-cased text: no word boundaries,
no negation handling and no accent folding.  The dot in 'e. coli' is a dot.
Rules are tried in order and the first match wins; null, empty and unmatched
text is 'other'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hazard terms, per category, in rule order.
ALLERGEN_TERMS = ("undeclared", "does not declare", "do not declare", "not declared", "does not list")
PATHOGEN_TERMS = (
    "salmonella", "listeria", "botulinum", "e. coli", "cyclospora", "patulin", "giardia", "norovirus",
)
FOREIGN_MATERIAL_TERMS = ("foreign object", "foreign material", "metal", "plastic", "glass")

# Ordered rule list: the first category whose terms match wins.
HAZARD_RULES = (
    ("allergen", ALLERGEN_TERMS),
    ("pathogen", PATHOGEN_TERMS),
    ("foreign_material", FOREIGN_MATERIAL_TERMS),
)
DEFAULT_CATEGORY = "other"
CATEGORIES = tuple(name for name, _ in HAZARD_RULES) + (DEFAULT_CATEGORY,)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_any(text: Column | str, terms) -> Column:
    """True when the lower-cased text contains any term; false on null."""
    lowered = F.lower(_col(text))
    hit = None
    for term in terms:
        cond = lowered.contains(term.lower())
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def is_allergen(text: Column | str) -> Column:
    return mentions_any(text, ALLERGEN_TERMS)


def is_pathogen(text: Column | str) -> Column:
    return mentions_any(text, PATHOGEN_TERMS)


def is_foreign_material(text: Column | str) -> Column:
    return mentions_any(text, FOREIGN_MATERIAL_TERMS)


def classify(text: Column | str, rules=HAZARD_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """One category per text, by the ordered rule list."""
    expr = None
    for name, terms in rules:
        cond = mentions_any(text, terms)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalize_label(label: Column | str) -> Column:
    """Normalise a human label: trimmed, lower-cased, spaces to underscores."""
    return F.regexp_replace(F.lower(F.trim(_col(label))), " ", "_")
