"""Merging conversations that begin alike into a trie of their turns.

The method is a burst trie. A container holds the conversations that share a
beginning. One that holds too many bursts: its beginning becomes a head of the
trie, and its conversations go to a container for each next turn. What remains
is small, so each container is sorted and swept into trie nodes on its own, and
many containers are swept at once.

A turn is known by a digest of its role and text, and a beginning by its turns'
digests in a row, so that byte order sorts conversations and a shared beginning
is a shared prefix.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import materialize

#: Bytes of a turn's digest.
TURN = 16
#: Different conversations that a container may hold.
CONTAINER = 5_000
WORD = r"[^\x20\x09-\x0D]+"

SEQUENCES = "path binary, words array<long>, conv_id long, copies long, ends string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, top binary")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def digest_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): the digests of each conversation's turns in a row, and their word counts."""
    role, text = (lambda turn: F.coalesce(turn["role"], F.lit(""))), (lambda turn: F.coalesce(turn["text"], F.lit("")))
    # The role's length keeps role and text apart.
    digest = F.array_join(F.transform("turns", lambda turn: F.left(F.sha2(F.concat(
        F.length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)).cast("binary"), 256),
        F.lit(2 * TURN))), "")
    words = F.transform("turns", lambda turn: F.regexp_count(text(turn), F.lit(WORD)).cast("long"))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.coalesce(F.unhex(digest), F.lit(b"")).alias("path"),
        F.coalesce(words, F.array().cast("array<long>")).alias("words"))


def merge_equal(digested: DataFrame) -> DataFrame:
    """SEQUENCES: one row for each different conversation, however many copies it has.

    `ends` is the SHA-256 of the copies' ids in ascending order, joined by
    commas. The ids arrive sorted and are hashed as they pass, so a large group
    of copies takes time but no memory.
    """

    def merge(batches):
        last, words, first, copies, ends = None, None, 0, 0, None
        for batch in batches:
            rows = []
            for path, counts, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if path != last:
                    if last is not None:
                        rows.append((last, words, first, copies, ends.hexdigest()))
                    last, words, first, copies, ends = path, counts, conv, 0, hashlib.sha256()
                ends.update(b",%d" % conv if copies else b"%d" % conv)
                copies += 1
            if rows:
                yield _batch(rows, SEQUENCE_TYPES)
        if last is not None:
            yield _batch([(last, words, first, copies, ends.hexdigest())], SEQUENCE_TYPES)

    return (digested.select("path", "words", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(merge, SEQUENCES))


SEQUENCE_TYPES = {"path": pa.binary(), "words": pa.list_(pa.int64()), "conv_id": pa.int64(), "copies": pa.int64(),
                  "ends": pa.string()}
NODE_TYPES = {**dict.fromkeys(COLUMNS[:-1], pa.int64()), "ends_sha256": pa.string(), "top": pa.binary()}


def _batch(rows: list[tuple], types: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def sweep(sequences: list[tuple], depth: int, parent: int | None) -> list[tuple]:
    """The trie nodes of one container as rows of NODES, the container's own first.

    sequences are (path, words, conv_id, copies, ends), sorted by path, and agree
    in their first `depth` turns; parent is the smallest member of the node above.
    """
    above, deep, members, smallest, ends, words = [], [], [], [], [], []
    branch, last = [], b""  # the nodes from the container's own down to the last one made
    for path, counts, conv, copies, digest in sequences:
        turns, low = len(path) // TURN, depth - 1
        high = min(turns, depth - 1 + len(branch))
        while low < high:  # the longest beginning shared with the last path
            middle = (low + high + 1) // 2
            if path[:middle * TURN] == last[:middle * TURN]:
                low = middle
            else:
                high = middle - 1
        if not branch:
            low = depth - 1
        del branch[low - depth + 1:]
        for level in range(low + 1, turns + 1):
            above.append(branch[-1] if branch else -1)
            branch.append(len(deep))
            deep.append(level)
            members.append(0)
            smallest.append(conv)
            ends.append(NO_ENDS)
            words.append(counts[level - 1] if level else 0)
        end = branch[-1]
        members[end], smallest[end], ends[end], last = copies, min(smallest[end], conv), digest, path
    children, leaves, saved = [0] * len(deep), [0] * len(deep), [0] * len(deep)
    for node in range(len(deep) - 1, -1, -1):  # nodes follow the ones above them
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * words[node]
        if (up := above[node]) >= 0:
            members[up] += members[node]
            smallest[up] = min(smallest[up], smallest[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    top = sequences[0][0][:depth * TURN]
    return [(smallest[i], deep[i], smallest[above[i]] if i else parent, members[i], children[i], leaves[i], saved[i],
             ends[i], None if i else top) for i in range(len(deep))]


def sweep_containers(contained: DataFrame) -> DataFrame:
    """NODES of all containers; `top` is the beginning of a container's own node, null for others."""

    def run(batches):
        held, at, nodes = [], None, []
        for batch in batches:
            for head, depth, parent, *sequence in zip(*(column.to_pylist() for column in batch.columns)):
                if at is not None and head != at[0]:
                    nodes += sweep(held, *at[1:])
                    held = []
                    if len(nodes) >= 10_000:
                        yield _batch(nodes, NODE_TYPES)
                        nodes = []
                at = (head, depth, parent)
                held.append(sequence)
        if held:
            yield _batch(nodes + sweep(held, *at[1:]), NODE_TYPES)

    return (contained.select("head", "depth", "parent", "path", "words", "conv_id", "copies", "ends")
            .repartition("head").sortWithinPartitions("head", "path").mapInArrow(run, NODES))


def build_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each node of the trie of conversations (conv_id, turns array<struct<role, text>>).

    A node is a beginning that one or more conversations share, from the empty
    one at depth 0, of which all are members:

    * conv_id, parent_conv_id: the smallest member of the node and of the node above it (null at the root)
    * n_convs, n_children, n_leaves: members, nodes right below, and nodes without any below in the subtree
    * saved_tokens: words that need not be repeated if each node of the subtree is stored once
    * ends_sha256: digest of the members that end here, as ids in ascending order, joined by commas

    A null role or text counts as empty, null turns as none. Rows without a
    conv_id are left out and repeated rows count each. Other columns are
    ignored, and an empty table has no node. A conversation must fit into a
    task's memory, as digests of 16 bytes a turn.
    """
    waiting = materialize(merge_equal(digest_turns(conversations)), "conversations").withColumn(
        "parent", F.lit(None).cast("long"))
    contained, heads, depth = [], [], 0
    while True:
        beginning = F.substring("path", 1, depth * TURN)
        here = waiting.withColumn("head", beginning).withColumn("depth", F.lit(depth))
        size = F.length("path") == depth * TURN
        last_words = F.get("words", F.lit(depth - 1)) if depth else F.lit(0)
        burst = materialize(here.groupBy("head").agg(
            F.count("*").alias("n"), F.sum("copies").alias("n_convs"), F.min("conv_id").alias("smallest"),
            F.max("parent").alias("parent_conv_id"), F.max(last_words).cast("long").alias("last_words"),
            F.coalesce(F.max(F.when(size, F.col("ends"))), F.lit(NO_ENDS)).alias("ends_sha256"))
            .where(F.col("n") > container), "heads")
        contained.append(here.join(burst, "head", "left_anti"))
        if burst.isEmpty():
            break
        heads.append(burst.withColumn("depth", F.lit(depth).cast("long")))
        # A conversation that ends at a head is told by it and goes no further.
        waiting = materialize(here.where(~size).drop("parent").join(
            burst.select("head", F.col("smallest").alias("parent")), "head").select(waiting.columns), "burst")
        depth += 1
    nodes = materialize(sweep_containers(reduce(DataFrame.unionByName, contained)), "nodes")
    if not heads:
        return nodes.select(COLUMNS)

    heads = reduce(DataFrame.unionByName, heads)
    own = (F.col("n_convs") - 1) * F.col("last_words")
    below = nodes.where("top IS NOT NULL").select("top", "depth", "n_leaves", "saved_tokens").union(
        heads.select("head", "depth", F.lit(0).cast("long"), own))
    # Every container and head adds to the heads above it; a head also to itself.
    levels = below.select("*", F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("level"))
    sums = levels.groupBy(F.substring("top", F.lit(1), (F.col("level") * TURN).cast("int")).alias("head")).agg(
        F.count_if(F.col("level") == F.col("depth") - 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"))
    return heads.join(sums, "head").withColumn("conv_id", F.col("smallest")).select(COLUMNS).union(nodes.select(COLUMNS))
