"""Token ids of whole documents by a tokenizer that never joins across white space.

The tokenizer's pattern drops white space and matches within it, so a text's
ids are the ids of its white-space separated words, one after another.  Arrow
splits a run of texts and finds its distinct words.  Each of them, and each
distinct part of one, is encoded once by the tokenizers library and then looked
up, which is several times faster than encoding running text.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recall_lake.llm.byte_characters import BYTE_CHARACTERS

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

TOKENIZER_FILE = "word_bpe_49k.json"
# Words (in each of two halves) and parts of words kept between batches, and the longest kept: about
# 200 MB a Python worker.
KNOWN_WORDS = 300_000
KNOWN_PARTS = 500_000
LONGEST_KNOWN = 64
# Words of ASCII and accented Latin letters with closing marks: the tokenizer only lower-cases them
# and cuts marks from letters, so both can be done here and the parts be looked up too.
MARKS = b".,:;?!|*$%&#"
PLAIN_WORD = re.compile(f"[A-Za-zß-öø-ÿÀ-ÖØ-Þ]+[{MARKS.decode()}]*")
PARTS = re.compile("[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")
# Texts are encoded in runs of about so many bytes, so that memory does not follow the batch.
RUN_BYTES = 1 << 20
# Runs of words are longer, because each word of a run is looked up once.
WORD_RUN_BYTES = 4 << 20
ID_BYTES = 4


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A special token's name inside a document is ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self._words: dict[bytes, bytes] = {}
        self._older_words: dict[bytes, bytes] = {}
        self._parts: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; a null text has none."""
        for run in text_runs(texts, WORD_RUN_BYTES):
            split = pc.ascii_split_whitespace(pa.array(run, pa.binary()).cast(pa.string()))
            words = split.flatten().dictionary_encode()
            ids = self._distinct(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
            ends = np.cumsum([0, *map(len, ids)]) // ID_BYTES
            values = pa.array(np.frombuffer(b"".join(ids), "<u4"))
            encoded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values).take(words.indices)
            # Where a text's words end among all words, and where these words' ids end among all ids.
            ends = encoded.offsets.to_numpy()[split.offsets.to_numpy()]
            found = encoded.values.to_numpy()
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                yield found[start:end].tobytes()

    def _distinct(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of some different words."""
        if len(self._words) > KNOWN_WORDS:
            self._words, self._older_words = {}, self._words
        if len(self._parts) > KNOWN_PARTS:
            self._parts.clear()
        ids = list(map(self._words.get, words))
        new, other = [at for at, found in enumerate(ids) if found is None], []
        for at in new:
            word = words[at]
            # A word in use moves over from the older half, so that common ones are never learnt again.
            ids[at] = self._older_words.get(word)
            if ids[at] is None:
                ids[at] = self._plain(word)
            if ids[at] is None:
                other.append(at)
        encoded = self._tokenizer.encode_batch_fast([words[at].decode("utf-8", "replace") for at in other], add_special_tokens=False)
        for at, found in zip(other, encoded):
            ids[at] = id_bytes(found.ids)
        self._words.update((words[at], ids[at]) for at in new if len(words[at]) <= LONGEST_KNOWN)
        return ids

    def _plain(self, word: bytes) -> bytes | None:
        """Ids of a word that is only lower-cased and cut into letters and marks; None for any other."""
        if word.isalpha():
            return self._part(word.lower())
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self._part(word[:-1].lower()) + self._part(word[-1:])
        if PLAIN_WORD.fullmatch(text := word.decode("utf-8", "replace")):
            return b"".join([self._part(part.encode()) for part in PARTS.findall(text.lower())])
        return None

    def _part(self, part: bytes) -> bytes:
        """Ids of one part of a word as the tokenizer's pattern cuts it."""
        ids = self._parts.get(part)
        if ids is None:
            shown = part.decode("latin-1").translate(BYTE_CHARACTERS)
            ids = id_bytes([token.id for token in self._tokenize(shown)])
            if len(part) <= LONGEST_KNOWN:
                self._parts[part] = ids
        return ids


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def text_runs(texts: Iterable[bytes | None], run_bytes: int = RUN_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``run_bytes`` together; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or b"")
        size += len(run[-1])
        if size >= run_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return WordEncoder(path)
