"""Encode texts to byte-level BPE ids and decode them, from a file of merge ranks.

The tokenizers library does the merging over printable stand-ins for bytes.
Each distinct match of the split pattern is encoded once per Python worker.
Decoding puts the bytes of all ids together before it reads characters, so a
character whose bytes are split between ids comes out whole.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.llm.byte_characters import BYTE_CHARACTERS
from recall_lake.llm.word_tokens import KNOWN_PARTS, LONGEST_KNOWN, text_runs

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank files; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids turned to text at a time.
DECODE_IDS = 1 << 16


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        from tokenizers.models import BPE

        shown = {token: self._shown(token) for token in ranks}
        # Any two tokens that join to a third may merge, at the third one's rank.
        merges = [
            (shown[token[:cut]], shown[token[cut:]])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._model = BPE({shown[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True)
        self._split = regex.compile(pattern).findall
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces: dict[str, bytes] = {}

    @staticmethod
    def _shown(token: bytes) -> str:
        return token.decode("latin-1").translate(BYTE_CHARACTERS)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        pieces, known = self._split(text), self._pieces
        if len(known) > KNOWN_PARTS:
            known.clear()
        new = set(pieces).difference(known)
        for piece in new:
            tokens = self._model.tokenize(self._shown(piece.encode("utf-8", "replace")))
            known[piece] = np.array([token.id for token in tokens], "<u4").tobytes()
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                del known[piece]
        return ids

    def offsets(self, text: str) -> np.ndarray:
        """The character of the text in which each id starts."""
        at, starts = 0, []
        for piece in self._split(text):
            data = piece.encode("utf-8", "replace")
            # Continuation bytes belong to the character before them.
            character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
            sizes = [len(self._tokens[token]) for token in np.frombuffer(self.encode(piece), "<u4").tolist()]
            starts.append(at + character[np.cumsum([0] + sizes[:-1])])
            at += len(piece)
        return np.concatenate(starts) if starts else np.zeros(0, np.int64)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode_text(self, ids: bytes) -> str:
        """Text of the ids, in runs of bounded size; characters split between runs stay whole."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [reader.decode(self.decode(ids[at : at + 4 * DECODE_IDS])) for at in range(0, len(ids), 4 * DECODE_IDS)]
        return "".join(parts) + reader.decode(b"", True)


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """One coder for each Python worker and rank file."""
    return ByteBpe(read_ranks(path))


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``doc_id, n_tokens, ids``."""
    coder = byte_bpe(ranks)
    for batch in batches:
        row = 0
        for run in text_runs(value.as_py() for value in batch.column(1)):
            ids = [coder.encode(text.decode("utf-8", "replace")) for text in run]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(run)),
                    pa.array([len(each) // 4 for each in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "n_tokens", "ids"],
            )
            row += len(run)


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """Add ``text``, decoded from ``ids``."""
    coder = byte_bpe(ranks)
    for batch in batches:
        texts = [coder.decode_text(ids.as_py()) for ids in batch.column("ids")]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def encode_documents(
    docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every document; ids are little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens.  Null and empty texts have
    no ids.  Repeated rows stay.  Other columns are ignored.
    """
    ranks = ranks or default_ranks()
    kind = docs.schema[id_col].dataType.simpleString()
    return _documents(docs, id_col, text_col).mapInArrow(
        lambda batches: encode_batches(batches, ranks), f"doc_id {kind}, n_tokens long, ids binary"
    )


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add the ``text`` that the ids of ``encode_documents`` stand for."""
    ranks = ranks or default_ranks()
    schema = encoded.select("doc_id", "n_tokens", "ids")
    kind = schema.schema["doc_id"].dataType.simpleString()
    return schema.mapInArrow(
        lambda batches: decode_batches(batches, ranks), f"doc_id {kind}, n_tokens long, ids binary, text string"
    )


def round_trip(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass over the documents: ``doc_id, n_tokens, ids, text``."""
    ranks = ranks or default_ranks()
    kind = docs.schema[id_col].dataType.simpleString()
    return _documents(docs, id_col, text_col).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, ranks), ranks),
        f"doc_id {kind}, n_tokens long, ids binary, text string",
    )
