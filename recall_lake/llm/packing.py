"""Pack documents into training sequences by first-fit decreasing.

Every document is tokenised once and cut into pieces of at most one sequence.
The pieces are dealt to random groups of bounded size, and each group is packed
on its own: pieces in order of decreasing length go to the first sequence with
enough room, found in a tournament tree over the room left in each sequence.
Only piece sizes are shuffled, never token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.llm.word_tokens import default_tokenizer, word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
# Documents to a group: large enough that the last, part-filled sequences hardly count.
GROUP_DOCUMENTS = 5_000

PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of at most ``sequence_tokens`` ids, with its place in the document.

    Each document ends with ``end_id``, so an empty or null text is one piece of
    one id.  Whole texts are encoded; other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString())
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            source, start, length, crc, total = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(value.as_py() for value in batch.column(1))):
                ids += end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    source.append(row)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            numbers = [pa.array(values, pa.int64()) for values in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *numbers],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(cut, schema)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, items taken in the given order, each put in the first bin with room.

    The tree's leaves hold the room left in each bin and every inner node the
    larger of its two children, so the first bin with room is one descent away.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths.tolist():
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack_pieces(pieces: DataFrame, groups: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences never mix groups.

    A piece's group follows from its document and start, so a rerun packs alike.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit(group["length"].to_numpy(), sequence_tokens)
        sequence_ids = (group["pack_group"].to_numpy(np.int64) << 32) + bins
        return group.drop(columns="pack_group").assign(sequence_id=sequence_ids, offset=offsets)

    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", F.lit("pack")), F.lit(groups)))
    schema = f"{PIECES.format(id=pieces.schema['doc_id'].dataType.simpleString())}, sequence_id long, offset long"
    return grouped.groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Cut and pack all documents: one row per piece with its sequence and offset.

    Null and empty texts are packed as their end id alone.  Repeated rows are
    packed as often as they occur.  An empty table gives no pieces.
    """
    groups = -(-docs.count() // group_documents) or 1
    return pack_pieces(cut_pieces(docs, tokenizer, end_id, sequence_tokens), groups, sequence_tokens)
