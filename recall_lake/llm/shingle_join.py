"""Link documents whose sets of word n-grams (shingles) are similar, by a prefix-tree join.

1. Shingles get one global order: by hash, with widely shared ones last.  Two
   similar sets must share many of their first shingles in that order.
2. Of the sets that share one of these, one is the centre, and the others hang on
   it if they may be similar.  What hangs together is a cluster, so even a large
   group of edited copies costs one row for each copy and shingle.  Where many
   clusters still meet at a shingle, they join the largest one there.
3. The sets of a cluster are compared in full with each other, in blocks of
   bounded size.
4. So are those of different clusters that still share enough first shingles.

Comparisons walk a trie over one side's ordered sets.  Overlaps along a shared
path are counted once, and a subtree is left as soon as the lengths that remain
cannot reach the similarity.

Documents with equal sets are one class from the start and are never compared
or paired.  Every link between different classes is found: the order, the blocks
and the pruning change how much is compared, not which sets end up together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.operators.components import link_components
from recall_lake.session import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# The most widely shared shingles are ordered last.  This changes the time a join takes, not its result.
SHARED_SHINGLES = 200_000
SHARED_BY = 32
# Shingles counted together, and shingles in a block of sets compared by one task.
COUNT_RUN = 1 << 21
BLOCK_SHINGLES = 1 << 22
# From so many clusters at one first shingle on, they join the largest there.  This too changes only the time.
MANY_CLUSTERS = 32
# From so many branches on, the sets below a node of the trie are counted at once.
MANY_BRANCHES = 16
_LAST = np.uint64(1 << 63)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct shingles of a text.

    ASCII capitals count as small letters, and words end at ASCII white space.  A
    text of fewer words is one shingle; one without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    shingles = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = (shingles + hashes[k : k + len(shingles)]) * _PRIME
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles >> np.uint64(1))


def in_order(shingles: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The same set in the global order: widely shared shingles, marked by the top bit, come last."""
    if not len(shared):
        return shingles
    at = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
    return np.sort(np.where(shared[at] == shingles, shingles | _LAST, shingles))


def shared_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles that most documents share, counted over all documents where tasks see them twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size = [], 0

        def counted() -> pa.RecordBatch:
            shingles, uses = np.unique(np.concatenate(run), return_counts=True)
            often = uses > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(shingles[often].view(np.int64)), pa.array(uses[often], pa.int64())], names=["shingle", "uses"]
            )

        for batch in batches:
            for text in batch.column(0):
                run.append(shingle_set(text.as_py(), words))
                size += len(run[-1])
                if size >= COUNT_RUN:
                    yield counted()
                    run, size = [], 0
        if run:
            yield counted()

    uses = docs.select("text").mapInArrow(count, "shingle long, uses long").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    most = uses.where(F.col("uses") >= SHARED_BY).orderBy(F.desc("uses"), "shingle").limit(SHARED_SHINGLES)
    return np.sort(most.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles to look at: a similar set has at least one of them."""
    return size + percent * -size // 100 + 1


def signatures(docs: DataFrame, shared, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, first_shingles`` for every document.

    ``set_id`` is a hash of the whole set.  A task states the first shingles of
    equal sets once.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, sets, firsts = [], [], []
            for text in batch.column(1):
                shingles = in_order(shingle_set(text.as_py(), words), shared.value)
                sizes.append(len(shingles))
                sets.append(set_id(shingles))
                new = len(shingles) and sets[-1] not in seen
                seen.add(sets[-1])
                firsts.append(shingles[: prefix_length(len(shingles), percent)].view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.int64()),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "first_shingles"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_id long, first_shingles array<long>")


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def distinct_sets(signed: DataFrame) -> DataFrame:
    """``set_id, n_shingles, n_first, end, member``, the last a document with that set.

    ``n_first`` counts its first shingles, and ``end`` is the place in the global
    order where they end.
    """
    end = F.element_at("first_shingles", -1).bitwiseXOR(F.lit(-(1 << 63)))  # the top bit comes last, not first
    return signed.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.max(F.when(F.col("first_shingles").isNotNull(), F.size("first_shingles"))).alias("n_first"),
        F.max(end).alias("end"),
        F.min("doc_id").alias("member"),
    )


def shared_entries(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """First shingles that two or more sets have; most have one.

    Returns ``shingle, set_id, n_shingles, n_shared, end, reach``: how many such
    shingles the set has, the place in the global order where its first shingles
    end, and how many shingles a similar set can have that ends later.  Such a
    set cannot have those first shingles that no other set has among its own.

    All first shingles are moved once, with nothing but their set's id; what else
    is known of a set joins the few that are shared.
    """
    same = Window.partitionBy("shingle")
    entries = (
        signed.select(F.explode("first_shingles").alias("shingle"), "set_id")
        .select("shingle", "set_id", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"))
        .where("low < high")
        .select("shingle", "set_id")
        .distinct()  # tasks state a set once each
    )
    common = F.col("n_shingles") - F.col("n_first") + F.col("n_shared")
    return (
        entries.join(sets.select("set_id", "n_shingles", "n_first", "end"), "set_id")
        .withColumn("n_shared", F.count(F.lit(1)).over(Window.partitionBy("set_id")))
        .withColumn("reach", F.floor(common * (100 + percent) / percent) - F.col("n_shingles"))
        .drop("n_first")
    )


def can_be_similar(common: Column, smaller: Column, larger: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar with so many of their first shingles in common.

    All common shingles up to where the first of the two prefixes ends are
    counted, and beyond it less than ``percent`` per cent of a set is left.
    """
    return (common * 100 + larger * percent) * (100 + percent) >= (smaller + larger) * 100 * percent


def candidate_stars(entries: DataFrame, percent: int) -> DataFrame:
    """For each set, the centre it has most in common with, if they may be similar: ``centre_set, set_id``.

    Of the sets that share a shingle, one is the centre and the others are
    counted against it, so a group of near copies costs one row each.  It is the
    set with the fewest shingles of its own, as the original of edited copies
    has: two copies differ from each other more than from the original.
    """
    own = -F.col("n_shared") / F.col("n_shingles")
    centres = entries.groupBy("shingle").agg(F.min(F.struct(own.alias("own"), "set_id", "n_shingles")).alias("centre"))
    common = (
        entries.join(centres, "shingle")
        .where(F.col("set_id") != F.col("centre.set_id"))
        .groupBy("set_id", "n_shingles", "centre")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    size, other = F.col("n_shingles"), F.col("centre.n_shingles")
    likely = can_be_similar(F.col("common"), F.least(size, other), F.greatest(size, other), percent)
    # One centre for each set: with all of them, chance likeness would join most sets to one cluster.
    return common.where(likely).groupBy("set_id").agg(F.max_by("centre.set_id", "common").alias("centre_set"))


def with_clusters(entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each set's ``cluster``; a set that hangs on no other is one of its own."""
    return entries.join(clusters, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))


def join_clusters(entries: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """The clusters after those around widely shared first shingles have joined the largest one there.

    Edited copies of one text can hang on different centres, or on none.  Where
    many clusters meet at a shingle, each set is counted against the largest of
    them only, one row for each set and shingle, and a fifth of its first
    shingles is enough: copies edited a little too much to link would otherwise
    be counted in pairs.  A cluster that joins another takes none in, so chance
    likeness does not chain.
    """
    entries = with_clusters(entries, clusters)
    sizes = entries.select("set_id", "cluster").distinct().groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    largest = (
        entries.select("shingle", "cluster")
        .distinct()
        .join(sizes, "cluster")
        .groupBy("shingle")
        .agg(F.max(F.struct("size", "cluster")).alias("other"), F.count(F.lit(1)).alias("clusters"))
        .where(F.col("clusters") >= MANY_CLUSTERS)
    )
    moves = (
        entries.join(largest, "shingle")
        .where(F.col("cluster") != F.col("other.cluster"))
        .groupBy("set_id", "n_shingles", "cluster", "other")
        .agg(F.count(F.lit(1)).alias("common"))
        .where(F.col("common") * 500 >= F.col("n_shingles") * (100 - percent))
        .groupBy("cluster")
        .agg(F.max("other").getField("cluster").alias("other"))
    )
    moves = stored(moves, "shingle_moves")
    moves = moves.join(moves.select(F.col("cluster").alias("other")), "other", "left_anti")
    # Sets that were clusters of their own, on either side, are not listed yet.
    alone = moves.select(F.explode(F.array("cluster", "other")).alias("set_id"))
    listed = clusters.unionByName(alone.withColumn("cluster", F.col("set_id"))).distinct()
    return listed.join(moves, "cluster", "left").select("set_id", F.coalesce("other", "cluster").alias("cluster"))


def candidate_members(entries: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar to one of another cluster: ``left_group, right_group, is_left, set_id``.

    Each set is counted against whole clusters, in which a shingle counts once
    however many members have it.  Of two similar sets, the one whose first
    shingles end first must reach the size of the other; this leaves out edited
    copies that differ too much from each other.  A pair of clusters needs such
    sets on both sides.
    """
    entries = with_clusters(entries, clusters)
    in_cluster = entries.groupBy("shingle", F.col("cluster").alias("other")).agg(
        F.min("n_shingles").alias("low"),
        F.max("n_shingles").alias("high"),
        F.min("end").alias("first_end"),
        F.max("end").alias("last_end"),
        F.max("reach").alias("far"),
    )
    reached = ((F.col("end") <= F.col("last_end")) & (F.col("low") <= F.col("reach"))) | (
        (F.col("first_end") <= F.col("end")) & (F.col("n_shingles") <= F.col("far"))
    )
    hits = (
        entries.join(in_cluster, "shingle")
        .where(
            (F.col("cluster") != F.col("other"))
            & (F.col("n_shingles") * 100 >= F.col("low") * percent)
            & (F.col("high") * 100 >= F.col("n_shingles") * percent)
            & reached
        )
        .groupBy("set_id", "n_shingles", "cluster", "other")
        .agg(F.count(F.lit(1)).alias("common"), F.min("low").alias("low"), F.max("high").alias("high"))
    )
    possible = can_be_similar(
        F.col("common"), F.least("n_shingles", "low"), F.greatest("n_shingles", "high"), percent
    )
    found = hits.where(possible).select(
        F.least("cluster", "other").alias("left_group"),
        F.greatest("cluster", "other").alias("right_group"),
        (F.col("cluster") < F.col("other")).alias("is_left"),
        "set_id",
    )
    both = found.groupBy("left_group", "right_group").agg(F.count_if("is_left").alias("left"), F.count(F.lit(1)).alias("all"))
    both = both.where("left > 0 AND left < all").select("left_group", "right_group")
    return found.join(both, ["left_group", "right_group"], "left_semi")


class SetTrie:
    """A trie over sets in the global order, kept as their sorted list and the lengths of common starts."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.order = np.array(sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes()))
        self.sets = [sets[k] for k in self.order]
        self.sizes = np.array([len(each) for each in self.sets])
        self.common = np.array([_common_start(a, b) for a, b in zip(self.sets, self.sets[1:])], np.int64)
        self.percent = percent

    def similar(self, own: np.ndarray) -> np.ndarray:
        """Positions of all sets similar to this one; each shared path is compared once."""
        found, overlaps = [], None
        # Subtrees to visit: first and last set, depth reached, overlap up to there.
        todo = [(0, len(self.sets), 0, 0)]
        while todo:
            low, high, depth, overlap = todo.pop()
            first = self.sets[low]
            shared_to = int(self.common[low : high - 1].min()) if high - low > 1 else len(first)
            path = first[depth:shared_to]
            at = np.minimum(np.searchsorted(own, path), len(own) - 1)
            overlap += int(np.count_nonzero(own[at] == path))
            own_left = len(own) - int(np.searchsorted(own, first[shared_to - 1], "right")) if shared_to else len(own)
            reachable = overlap + min(own_left, int(self.sizes[low:high].max()) - shared_to)
            if not self._enough(reachable, len(own), int(self.sizes[low:high].min())):
                continue
            if high - low == 1:
                found.append([low])
                continue
            branches = low + 1 + np.flatnonzero(self.common[low : high - 1] == shared_to)
            if len(branches) >= MANY_BRANCHES:
                overlaps = self._overlaps(own) if overlaps is None else overlaps
                found.append(low + np.flatnonzero(self._enough(overlaps[low:high], len(own), self.sizes[low:high])))
                continue
            ends = [low, *branches.tolist(), high]
            todo += [(start, end, shared_to, overlap) for start, end in zip(ends, ends[1:])]
        return self.order[np.concatenate(found)] if found else np.zeros(0, np.int64)

    def _enough(self, overlap, size, other_size):
        return overlap * (100 + self.percent) >= self.percent * (size + other_size)

    @cached_property
    def _differences(self) -> tuple[np.ndarray, ...]:
        """What most sets have, and for each shingle the sets that differ from it there.

        Edited copies of one text differ from it in few places, so these lists stay short.
        """
        shingles, uses = np.unique(np.concatenate(self.sets), return_counts=True)
        most = shingles[uses * 2 > len(self.sets)]
        differ = [np.setxor1d(each, most, assume_unique=True) for each in self.sets]
        sizes = np.array([len(each) for each in differ])
        flat, owner = np.concatenate(differ), np.repeat(np.arange(len(differ)), sizes)
        by_shingle = np.argsort(flat, kind="stable")
        return most, sizes, flat[by_shingle], owner[by_shingle]

    def _overlaps(self, own: np.ndarray) -> np.ndarray:
        """The size of the intersection with every set, from the places where both differ from most sets."""
        most, sizes, shingles, owner = self._differences
        differ = np.setxor1d(own, most, assume_unique=True)
        starts, ends = np.searchsorted(shingles, differ), np.searchsorted(shingles, differ, "right")
        lists = [owner[start:end] for start, end in zip(starts, ends) if end > start]
        both = np.bincount(np.concatenate(lists), minlength=len(sizes)) if lists else 0
        return (len(own) + self.sizes - (len(differ) + sizes - 2 * both)) // 2


def connecting_links(left: dict[int, np.ndarray], right: dict[int, np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets of two sides, which may be the same, without those that join nothing new."""
    ids = list(left) if right is left else [*left, *right]
    first_right = len(ids) - len(right)
    joined = np.arange(len(ids))
    trie = SetTrie(list(right.values()), percent)
    for k, own in enumerate(left.values()):
        found = trie.similar(own) + first_right
        for each, at in zip(*np.unique(joined[found], return_index=True)):
            if each != joined[k]:
                yield ids[k], ids[found[at]]
                joined[joined == each] = joined[k]


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def compare_groups(docs: DataFrame, members: DataFrame, shared, words: int, percent: int) -> DataFrame:
    """Links that connect the similar sets of each pair of groups: ``left_set, right_set``.

    ``members`` has ``left_group, right_group, is_left, set_id, n_shingles,
    member``, the last a document with that set.  A group paired with itself has
    its sets on the left side only.  Each side is dealt to blocks of bounded size,
    and each block of one side meets each of the other.
    """
    pair = ["left_group", "right_group"]
    alone = F.col("left_group") == F.col("right_group")
    blocks = members.groupBy(*pair).agg(
        *(
            F.ceil(F.sum(F.when(F.col("is_left") == side, F.col("n_shingles"))) / BLOCK_SHINGLES).alias(name)
            for side, name in ((True, "left_blocks"), (False, "right_blocks"))
        )
    )

    texts = docs.join(members, docs["doc_id"].eqNullSafe(members["member"])).select(*pair, "is_left", "set_id", "text")
    own = F.when(F.col("is_left"), F.col("left_blocks")).otherwise(F.col("right_blocks"))
    others = F.when(F.col("is_left") & ~alone, F.col("right_blocks")).otherwise(F.col("left_blocks"))
    # Blocks of one group meet once: the lower one is the left side.
    is_left = F.when(alone, F.col("own") <= F.col("other")).otherwise(F.col("is_left"))
    placed = (
        texts.join(blocks, pair)
        .withColumn("own", F.pmod(F.xxhash64("set_id"), own))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        .withColumn("is_left", is_left)
        .select(
            *pair,
            F.when(F.col("is_left"), F.col("own")).otherwise(F.col("other")).alias("left_block"),
            F.when(F.col("is_left"), F.col("other")).otherwise(F.col("own")).alias("right_block"),
            "is_left",
            "set_id",
            "text",
        )
    )

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        sides = {True: {}, False: {}}
        for is_left, each, text in zip(*(group[name] for name in ("is_left", "set_id", "text"))):
            shingles = in_order(shingle_set(text.as_py(), words), shared.value)
            # An id that stands for several texts brings them all; only the member's own set counts.
            if set_id(shingles) == each.as_py():
                sides[is_left.as_py()][each.as_py()] = shingles
        left_group, right_group, left_block, right_block = (each.as_py() for each in key)
        left = sides[True]
        right = left if (left_group, left_block) == (right_group, right_block) else sides[False]
        links = list(connecting_links(left, right, percent)) if left and right else []
        return pa.table(
            {
                "left_set": pa.array([each for each, _ in links], pa.int64()),
                "right_set": pa.array([each for _, each in links], pa.int64()),
            }
        )

    return placed.groupBy(*pair, "left_block", "right_block").applyInArrow(compare, "left_set long, right_set long")


def join_sets(docs: DataFrame, signed: DataFrame, shared, words: int, percent: int) -> DataFrame:
    """``set_id, class`` for every set that is linked, directly or not, to another; the class is its smallest set."""
    sets = stored(distinct_sets(signed), "shingle_sets")
    known = sets.select("set_id", "n_shingles", "member")
    entries = stored(shared_entries(signed, sets, percent), "shared_shingles")

    # First the sets that hang together around centres: edited copies of one text meet here.
    clusters = link_components(stored(candidate_stars(entries, percent), "shingle_stars"))
    clusters = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    clusters = clusters.unionByName(clusters.select(F.col("cluster").alias("set_id"), "cluster").distinct())
    clusters = stored(join_clusters(entries, clusters, percent), "shingle_clusters")
    own = clusters.select(
        F.col("cluster").alias("left_group"), F.col("cluster").alias("right_group"), F.lit(True).alias("is_left"), "set_id"
    )

    # Then whatever else may link two of the clusters.
    others = candidate_members(entries, clusters, percent)
    members = stored(own.unionByName(others), "shingle_members").join(known, "set_id")
    links = compare_groups(docs, members, shared, words, percent)
    return link_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("class"))


def near_duplicate_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document, over whole texts.

    Two documents link when their sets' intersection is at least ``percent``
    per cent of their union.  ``component_id`` is the smallest id reachable by
    links.  A null text or one without words has no shingles and no links.
    Repeated rows stay, and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_shingles(docs, words))
    signed = stored(signatures(docs, shared, words, percent), "shingle_signatures")
    classes = join_sets(docs, signed, shared, words, percent)

    sets = signed.where(F.col("n_shingles") > 0).groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    sets = sets.join(classes, "set_id", "left").select("set_id", F.coalesce("class", "set_id").alias("class"), "smallest")
    smallest = sets.groupBy("class").agg(F.min("smallest").alias("component_id"))
    found = sets.join(smallest, "class").select("set_id", "component_id")
    return signed.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
