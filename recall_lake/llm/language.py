"""Language identification with one Bloom filter lookup for all languages.

Each filter slot holds a bitmask with one bit per language.  The bitwise AND of
an n-gram's slots is the set of all languages that contain it.  Summed over a
text this gives a count per language, from which the share that chance alone
would give is taken off; the language with most left is the text's.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.session import stored

UNDETERMINED = "und"
# N-gram lengths in characters, word ends included.
ORDERS = (2, 3, 4)
# N-grams of each language at most.
LANGUAGE_GRAMS = 50_000
# N-grams counted together in training.
COUNT_RUN = 1 << 21
# So many tasks share the choice of one language's n-grams.
SALTS = 256
# An n-gram belongs to a language that uses it at least so often, relative to its keenest user.
RELATIVE_USE = 0.5
SLOT_BITS = 21
HASHES = 3
MASK_LANGUAGES = 64
# Characters hashed at a time, so that memory does not follow the longest text.
RUN_CHARACTERS = 1 << 18
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's n-grams of letters, with one space between words."""
    for at in range(0, len(text), RUN_CHARACTERS):
        part = text[at : at + RUN_CHARACTERS + max(ORDERS) - 1].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "<u4")
        letters = _is_letter()[codes]
        codes = np.where(letters, codes, 32).astype(np.uint64)[letters | np.append(True, letters[:-1])]
        mixed = np.zeros(len(codes), np.uint64)
        for order in range(1, max(ORDERS) + 1):
            mixed = (mixed[: len(codes) - order + 1] + codes[order - 1 :]) * _PRIME
            mixed ^= mixed >> np.uint64(29)
            if order in ORDERS:
                yield mixed


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (grams >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filters: each of ``masks`` has a slot's membership in up to 64 languages as bits."""

    languages: list[str]
    masks: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """``grams`` has the n-grams of each language."""
        languages, masks, filled = sorted(grams), [], []
        for first in range(0, len(languages), MASK_LANGUAGES):
            block = languages[first : first + MASK_LANGUAGES]
            mask = np.zeros(1 << SLOT_BITS, np.min_scalar_type((1 << len(block)) - 1))
            for k, language in enumerate(block):
                bit = mask.dtype.type(1 << k)
                for slots in _slots(grams[language]):
                    mask[slots] |= bit
                filled.append(np.count_nonzero(mask & bit) / len(mask))
            masks.append(mask)
        return cls(languages, masks, np.array(filled) ** HASHES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that the language contains."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            slots = list(_slots(grams))
            for first, mask in zip(range(0, len(hits), MASK_LANGUAGES), self.masks):
                found = functools.reduce(np.bitwise_and, [mask[each] for each in slots])
                counts = [np.count_nonzero(found & found.dtype.type(1 << k)) for k in range(min(MASK_LANGUAGES, len(hits) - first))]
                hits[first : first + len(counts)] += counts
            total += len(grams)
        share = np.clip((hits / max(total, 1) - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def _sum_uses(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several counts, with the sums of their uses."""
    grams, uses = (np.concatenate(each) for each in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, uses = grams[order], uses[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[starts], np.add.reduceat(uses, starts)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, uses``: how often each language uses each n-gram in all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, counted = {}, {}

        def count_texts() -> int:
            for lang, grams in texts.items():
                counted.setdefault(lang, []).append(np.unique(np.concatenate(grams), return_counts=True))
            texts.clear()
            return sum(len(grams) for parts in counted.values() for grams, _ in parts)

        def sums() -> Iterator[pa.RecordBatch]:
            for lang, parts in counted.items():
                grams, uses = _sum_uses(parts)
                columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(grams), np.int64))), pa.array(grams.view(np.int64)), pa.array(uses)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "uses"])
            counted.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for grams in ngrams(text.as_py()):
                    if len(grams):
                        texts.setdefault(lang, []).append(grams)
                        size += len(grams)
                    if size >= COUNT_RUN:
                        size = 0
                        if count_texts() >= COUNT_RUN:
                            yield from sums()
        count_texts()
        yield from sums()

    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counted = usable.select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, gram long, uses long")
    return counted.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


def train(labelled: DataFrame, language_grams: int = LANGUAGE_GRAMS) -> LanguageFilter:
    """Fit filters on all rows of ``text, lang``; those without text or language are left out.

    Of the n-grams that a language uses about as much as any other language does,
    relative to all it uses, its ``language_grams`` most used ones are kept.  So a
    language with few documents is learnt beside large ones.
    """
    uses = stored(count_ngrams(labelled), "language_ngrams")
    totals = uses.groupBy("lang").agg(F.sum("uses").alias("total"))
    shares = uses.join(totals, "lang").withColumn("share", F.col("uses") / F.col("total"))
    shares = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    kept = shares.where(F.col("share") >= RELATIVE_USE * F.col("most")).select("lang", "gram", "uses")
    for group in (["lang", F.pmod("gram", F.lit(SALTS))], ["lang"]):  # no task sorts all n-grams of a language
        most_used = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("uses"), "gram"))
        kept = kept.withColumn("row", most_used).where(F.col("row") <= language_grams)
    found = kept.select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: grams.to_numpy(np.int64).view(np.uint64) for lang, grams in found.groupby("lang")["gram"]})


def identify(
    docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text, then the columns to ``keep``.

    A text that is null or has no letter is undetermined, with score 0.
    Repeated rows stay.  Other columns, the known language too, do not count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                    *batch.columns[2:],
                ],
                names=["doc_id", "lang_pred", "score", *keep],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    kept = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double{kept}"
    )


def usual_score(found: DataFrame, part: float = 0.999) -> float:
    """The score that this part of the identified documents with letters and a known ``lang`` reach; 0 without any."""
    scores = found.where(F.col("lang").isNotNull() & (F.col("lang_pred") != UNDETERMINED))
    return scores.agg(F.percentile_approx("score", 1 - part)).first()[0] or 0.0
