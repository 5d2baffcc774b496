"""The trie of conversation beginnings, and what sharing them would save.

A conversation is a sequence of turns; every distinct beginning is a node.  The
turns of a conversation stand side by side as columns, and ``ROLLUP`` over these
columns aggregates all its beginnings in one pass, counting shared ones together
before the shuffle.  ``grouping_id`` tells the depth.  Conversations with more
turns than columns go on in further blocks of columns, each keyed by the node at
which the block before it ends.  Texts are replaced by digests first, so they
are never shuffled.

Totals over subtrees need no walk through the trie.  Each node belongs to its
smallest conversation, and a conversation owns its nodes from some depth on.  So
a subtree's totals are sums over its conversations: of those that own a leaf,
and of the words that each shares with a smaller one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.session import stored

# Turns that stand side by side in one block.
BLOCK_TURNS = 8
# Conversation ids that are joined to one text before they are hashed.
CHUNK_IDS = 1000
WORD = r"[^\x20\x09-\x0D]+"
# A beginning is known by two hashes, each the exclusive or of its turns' hashes.
KEY = ["key_a", "key_b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role_text, words`` of every turn, numbered from 1 in each conversation.

    Null turns come first, null roles and texts are empty, and turns of one
    number are ordered by role and digest.  ``role_text`` is a digest of both.
    Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256).alias("role_text"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "role_text")
    return turns.withColumn("position", F.row_number().over(order)).select("conv_id", "position", "role_text", "words")


def build_trie(conversations: DataFrame, turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conversations`` holds each ``conv_id`` once, those without turns too;
    ``turns`` is as ``ordered_turns`` returns it, though positions may have gaps.
    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``: the smallest conversation with this beginning,
    its number of turns, the parent's ``conv_id``, the conversations with it, the
    nodes right below, the leaves in its subtree, the words there that need no
    second reading, and the digest of the sorted ids of the conversations that
    end here.  Without conversations there are no nodes.
    """
    blocks = stored(_blocks(conversations, turns, block_turns), "trie_blocks")
    nodes = stored(_roll_up(blocks, block_turns, "min(conv_id) AS conv_id"), "trie_nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), KEY, "left").fillna(0, ["n_children"])
    # A conversation has shared all words before the first node that it owns.
    owners = nodes.groupBy("conv_id").agg(
        F.min("words_before").alias("shared_words"), F.max((F.col("n_children") == 0).cast("long")).alias("own_leaf")
    )
    owners = stored(owners, "trie_owners")
    shares = blocks.join(owners, "conv_id", "left").withColumns(
        {"shared_words": F.coalesce("shared_words", "all_words"), "own_leaf": F.coalesce("own_leaf", F.lit(0))}
    )
    totals = _roll_up(
        shares, block_turns, "count(*) AS n_convs", "sum(shared_words) AS shared_words", "sum(own_leaf) AS n_leaves"
    ).select(*KEY, "n_convs", "shared_words", "n_leaves")
    own = owners.select("conv_id", F.col("shared_words").alias("own_shared_words"))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, KEY).join(_end_digests(blocks), KEY, "left").join(own, "conv_id")
    return found.join(parents, ["parent_a", "parent_b"]).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared_words") - F.col("own_shared_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _hash(start: int) -> Column:
    """60 bits of a turn's digest, bound to its position."""
    digest = F.sha2(F.concat_ws(":", F.col("position").cast("string"), "role_text").cast("binary"), 256)
    return F.conv(F.substring(digest, start, 15), 16, 10).cast("long")


def _blocks(conversations: DataFrame, turns: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and block: its turns side by side as ``turn0, turn1, ...``.

    ``before`` is the node before the block and ``end`` the one after it.  A
    conversation without turns has one block without any.
    """
    in_order = Window.partitionBy("conv_id").orderBy("position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = {"a": F.bit_xor("turn.a").over(so_far), "b": F.bit_xor("turn.b").over(so_far), "words": F.sum("turn.words").over(so_far)}
    turns = (
        turns.withColumn("position", F.row_number().over(in_order))
        .select("conv_id", "position", F.struct(_hash(1).alias("a"), _hash(16).alias("b"), "words").alias("turn"))
        .withColumn("node", F.struct(*[column.alias(name) for name, column in node.items()]))
        .withColumn("block", F.floor((F.col("position") - 1) / block_turns).cast("int"))
    )
    side_by_side = turns.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("position", "turn", "node"))).alias("turns"))
    start = F.struct(*[F.lit(0).cast("long").alias(name) for name in node])
    first, end = F.get("turns", F.lit(0)), F.element_at("turns", -1)["node"]
    before = F.struct(
        first["node"]["a"].bitwiseXOR(first["turn"]["a"]).alias("a"),
        first["node"]["b"].bitwiseXOR(first["turn"]["b"]).alias("b"),
        (first["node"]["words"] - first["turn"]["words"]).alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    blocks = side_by_side.select(
        "conv_id",
        "block",
        before.alias("before"),
        end.alias("end"),
        (F.col("block") == F.max("block").over(whole)).alias("is_last"),
        F.max(end["words"]).over(whole).alias("all_words"),
        *[F.get("turns", F.lit(place))["turn"].alias(f"turn{place}") for place in range(block_turns)],
    )
    return conversations.select("conv_id").join(blocks, "conv_id", "left").withColumns(
        {
            "block": F.coalesce("block", F.lit(0)),
            "before": F.coalesce("before", start),
            "end": F.coalesce("end", start),
            "is_last": F.coalesce("is_last", F.lit(True)),
            "all_words": F.coalesce("all_words", F.lit(0)),
        }
    )


def _roll_up(blocks: DataFrame, block_turns: int, *totals: str) -> DataFrame:
    """Aggregates of every beginning, with its key, its parent's, its depth and the words before its last turn."""
    turns = [f"turn{place}" for place in range(block_turns)]
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, before, {', '.join(turns)}, {block_turns} - bit_count(grouping_id()) AS level, {', '.join(totals)}
            FROM {{blocks}} GROUP BY block, before, ROLLUP ({', '.join(turns)})""",
        blocks=blocks,
    )
    path = F.array_compact(F.array(*turns))
    # Levels below a conversation's end repeat it, and a later block starts at a node of the block before.
    rolled = rolled.where((F.size(path) == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    last = {name: F.coalesce(F.try_element_at(path, F.lit(-1))[name], F.lit(0)) for name in ("a", "b", "words")}
    reached = {
        name: reduce(Column.bitwiseXOR, [F.coalesce(F.col(f"{turn}.{name}"), F.lit(0)) for turn in turns], F.col(f"before.{name}"))
        for name in ("a", "b")
    }
    words = sum((F.coalesce(F.col(f"{turn}.words"), F.lit(0)) for turn in turns), F.col("before.words"))
    return rolled.select(
        reached["a"].alias("key_a"),
        reached["b"].alias("key_b"),
        reached["a"].bitwiseXOR(last["a"]).alias("parent_a"),
        reached["b"].bitwiseXOR(last["b"]).alias("parent_b"),
        (F.col("block") * block_turns + F.col("level")).alias("depth"),
        (words - last["words"]).alias("words_before"),
        *[total.rpartition(" ")[2] for total in totals],
    )


def _end_digests(blocks: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their sorted ids.

    Ids are joined in chunks of neighbouring ones, so no group is gathered whole;
    a task then hashes a node's chunks in order as they stream by.
    """
    ends = blocks.where("is_last").groupBy(
        F.col("end.a").alias("key_a"), F.col("end.b").alias("key_b"), (F.col("conv_id") - F.pmod("conv_id", F.lit(CHUNK_IDS))).alias("chunk")
    )
    ids = F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>"))
    chunks = ends.agg(ids.alias("ids")).repartition(*KEY).sortWithinPartitions(*KEY, "chunk")
    return chunks.select(*KEY, "ids").mapInArrow(_hash_chunks, "key_a long, key_b long, ends_sha256 string")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"key_a": pa.int64(), "key_b": pa.int64(), "ends_sha256": pa.string()}
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], list(kinds))
