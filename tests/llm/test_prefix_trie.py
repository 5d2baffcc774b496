"""The trie of conversation beginnings against one that is built turn by turn."""

import hashlib
import random
import re

import pytest

from recall_lake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words int, depth string"


def tree_by_hand(conversations):
    """Rows of the trie over ``{conv_id: [(role, text), ...]}``."""
    members, rows = {}, set()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for path, inside in members.items():
        below = [node for node in members if node[: len(path)] == path]
        children = [node for node in below if len(node) == len(path) + 1]
        leaves = [node for node in below if not any(len(other) > len(node) and other[: len(node)] == node for other in below)]
        saved = sum((len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) for node in below if node)
        ends = ",".join(str(conv) for conv in sorted(inside) if len(conversations[conv]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(path), parent, len(inside), len(children), len(leaves), saved, digest))
    return rows


def made_up_conversations():
    """Invented chats that branch at every depth: copies, beginnings of others, and long ones."""
    dice = random.Random(5)
    says = ["hello", "", "yes  please\n now", "a b\tc", "naïve 漢字"]
    chats = {}
    for conv in range(-3, 60):
        kept = chats[dice.choice(list(chats))] if chats else []
        kept = kept[: dice.randrange(len(kept) + 1)]
        chats[conv] = kept + [(dice.choice(["user", "assistant"]), dice.choice(says)) for _ in range(dice.randrange(7))]
    chats[7000] = chats[59] * 3 + [("user", "end")]
    return chats


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_equals_one_built_turn_by_turn(spark, block_turns):
    chats = made_up_conversations()
    rows = [(conv, turn, role, text, 1, "x") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    found = prefix_trie.build_trie(ids, turns, block_turns).collect()
    assert len(found) == len({(row.conv_id, row.depth) for row in found})
    assert {tuple(row) for row in found} == tree_by_hand(chats)


def test_turn_order_nulls_and_repeated_rows(spark):
    rows = [
        (1, 2, "user", "last", 1, "x"), (1, None, None, None, 1, "x"), (1, 0, "user", "b", 1, "x"),
        (1, 0, "user", "b", 1, "x"), (2, 5, "", "", 1, "x"), (None, 1, "user", "lost", 1, "x"),
    ]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    words = {(row.conv_id, row.position): row.words for row in turns}
    assert words == {(1, 1): 0, (1, 2): 1, (1, 3): 1, (1, 4): 1, (2, 1): 0}
    same = {row.role_text for row in turns if row.position == 1}
    assert len(same) == 1  # null and empty are alike


def test_many_conversations_that_end_at_one_node(spark):
    ids = spark.range(3500).withColumnRenamed("id", "conv_id")
    turns = prefix_trie.ordered_turns(spark.createDataFrame([], SCHEMA))
    (root,) = prefix_trie.build_trie(ids, turns).collect()
    expected = hashlib.sha256(",".join(map(str, range(3500))).encode()).hexdigest()
    assert tuple(root) == (0, 0, None, 3500, 0, 1, 0, expected)


def test_no_conversations(spark):
    turns = prefix_trie.ordered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.build_trie(turns.select("conv_id"), turns).collect() == []
