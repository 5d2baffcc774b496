"""Count the pieces a unigram tokenizer would cut each text into, without cutting it.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word,
and dynamic programming keeps, for each position, the best score and how many
pieces reach it.  No piece crosses a space, so a text's count is the sum over
its words, and each distinct word is scored once per Python worker.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.llm.word_tokens import KNOWN_PARTS, LONGEST_KNOWN, text_runs

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def default_vocabulary() -> str:
    """The scored piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and their scores, as the model file states them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


class PieceCounter:
    """Counts pieces by the rules of a unigram tokenizer.

    Of equally good ways to reach a position, the one whose last piece starts
    earliest wins.  A character that is no piece by itself may also stand alone,
    at a penalty, and counts one piece per UTF-8 byte.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of a text; every space starts a new word, and so does the text itself."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = (text[1:] if text[0] == " " else text).split(" ")
        known = self._known
        if len(known) > KNOWN_PARTS:
            known.clear()
        new = set(words).difference(known)
        for word in new:
            known[word] = self._best_path(SPACE + word)
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del known[word]
        return total

    def _best_path(self, word: str) -> int:
        worst = float("-inf")
        scores, counts = [0.0] + [worst] * len(word), [0] * (len(word) + 1)
        reached = 0

        def close(upto: int) -> None:
            """All pieces ending by here are seen: let unknown characters stand alone."""
            for end in range(reached + 1, upto + 1):
                character = word[end - 1]
                if character not in self._single and scores[end - 1] + self._unknown > scores[end]:
                    scores[end] = scores[end - 1] + self._unknown
                    counts[end] = counts[end - 1] + len(character.encode("utf-8", "replace"))

        # Matches come by their end, the longest first.
        for last, (length, score) in self._pieces.iter(word):
            if last > reached:
                close(last)
                reached = last
            start = last + 1 - length
            if scores[start] + score > scores[last + 1]:
                scores[last + 1] = scores[start] + score
                counts[last + 1] = counts[start] + 1
        close(len(word))
        return counts[-1]


@functools.cache
def piece_counter(path: str) -> PieceCounter:
    """One counter for each Python worker and vocabulary file."""
    return PieceCounter(read_vocabulary(path))


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens`` for every document, over whole texts.

    Null and empty texts have no tokens.  Repeated rows stay.  Other columns are
    ignored.
    """
    vocabulary = vocabulary or default_vocabulary()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            counts = [
                counter.count(text.decode("utf-8", "replace"))
                for run in text_runs(value.as_py() for value in batch.column(1))
                for text in run
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(
        measure, f"doc_id {kind}, n_tokens long"
    )
