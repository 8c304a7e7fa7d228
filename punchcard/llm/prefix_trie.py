"""The trie of conversation prefixes: how much text conversations share from their start.

Conversations are sorted by their turns, so those that share a prefix stand next
to each other. Within a block of neighbours, the longest common prefix of each pair
is an edge; the edges are taken by descending depth and joined by union-find. Every
component is a node of the trie at that depth, and every merge a branching one.

A block knows all about the nodes inside it. Those on the path of its first or last
conversation may go on in the next block: their counts are partial and are added up
across blocks, less what the blocks on both sides of a boundary have counted.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.llm.text import word_count
from punchcard.sources.storage import stored

# Conversations and turns of one block.
BLOCK_CONVERSATIONS = 50_000
BLOCK_TURNS = 200_000
TURN = "struct<high:long,low:long,words:long>"
EMPTY = hashlib.sha256(b"").hexdigest()

# parent is set where the parent goes on in another block, and key where the node itself does.
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema([("kind", pa.string()), ("key", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("ends_sha256", pa.string()), ("ends", pa.binary()),
                   ("block", pa.int64()), ("turns", pa.list_(pa.struct([(c, pa.int64()) for c in ("high", "low", "words")])))])
_NODE_DDL = ("kind string, key binary, parent binary, conv_id long, depth long, parent_conv_id long, "
             + ", ".join(f"{c} long" for c in _COUNTS) + f", ends_sha256 string, ends binary, block long, turns array<{TURN}>")


def turn_digest(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: a 128-bit hash of role and text, and the words of the text. Null counts as empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    return F.struct(F.xxhash64(F.lit(0), role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), word_count(text).alias("words"))


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of ``turns`` (conv_id, turn, role, text): the digests of each
    conversation in order of turn, null first, then role."""
    step = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), turn_digest(F.col("role"), F.col("text")).alias("digest"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("t"))
            .select("conv_id", F.transform("t", lambda t: t["digest"]).alias("turns")))


def common_prefix(a: list[tuple], b: list[tuple]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def path_keys(turns: list[tuple]) -> list[bytes]:
    """A 128-bit name for each prefix of a conversation, the empty one included."""
    keys = [b""]
    for high, low, _ in turns:
        keys.append(xxhash.xxh3_128_digest(keys[-1] + high.to_bytes(8, "big", signed=True) + low.to_bytes(8, "big", signed=True)))
    return keys


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else EMPTY


def block_nodes(ids: list[int], convs: list[list[tuple]], block: int) -> Iterator[dict]:
    """The nodes of sorted conversations. Those on the paths of the first and the last
    one come as partial counts (kind ``open``), all others complete (``node``)."""
    n = len(ids)
    ending, joining = defaultdict(list), defaultdict(list)
    for i, c in enumerate(convs):
        ending[len(c)].append(i)
        if i:
            joining[common_prefix(convs[i - 1], c)].append(i)
    open_keys = {}
    for i in (0, n - 1):
        for d, k in enumerate(path_keys(convs[i])):
            open_keys[i, d] = k
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    members, least, last = [1] * n, list(ids), list(range(n))
    below: dict[int, list[dict]] = {}  # the nodes one level deeper, by component
    for depth in range(max(map(len, convs)), -1, -1):
        ends: dict[int, list[int]] = {}
        for i in ending[depth]:
            below[i], ends[i] = [], [ids[i]]
        for i in joining[depth]:  # the edge between i - 1 and i, whose components now share a node
            a, b = find(i - 1), find(i)
            root[b] = a
            members[a] += members[b]
            least[a] = min(least[a], least[b])
            last[a] = last[b]
            below[a] += below.pop(b)
            if b in ends:
                ends.setdefault(a, []).extend(ends.pop(b))
        level = {}
        for r, children in below.items():
            words = convs[r][depth - 1][2] if depth else 0
            # A component holds neighbours, so its root, the leftmost one, tells whether the first conversation is in it.
            key = open_keys.get((0, depth)) if r == 0 else open_keys.get((n - 1, depth)) if last[r] == n - 1 else None
            for c in children:
                c["parent_conv_id"], c["parent"] = least[r], key
                yield c
            here = sorted(ends.get(r, ()))
            node = {"kind": "node" if key is None else "open", "key": key, "conv_id": least[r], "depth": depth, "n_convs": members[r],
                    "n_children": len(children), "n_leaves": sum(c["n_leaves"] for c in children) if children else 1,
                    "saved_tokens": (members[r] - 1) * words + sum(c["saved_tokens"] for c in children)}
            if key is None:
                node["ends_sha256"] = _digest(here)
            elif here:
                node["ends"], node["block"] = zstandard.compress(np.array(here, np.int64).tobytes()), block
            level[r] = [node]
        below = level
    yield from (node for nodes in below.values() for node in nodes)


def boundary_counts(before: list[tuple], after: list[tuple]) -> Iterator[dict]:
    """What the blocks on both sides of a boundary have counted twice, for each node that they share."""
    shared = common_prefix(before, after)
    keys = path_keys(before[:shared])
    words = 0
    for depth in range(shared, -1, -1):
        words += before[depth - 1][2] if depth else 0
        yield {"kind": "open", "key": keys[depth], "parent": keys[depth - 1] if depth else None, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared),
               "n_leaves": -int(shared == len(before)), "saved_tokens": words}


def _range_nodes(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted range, in blocks of ``block`` conversations at most,
    and its first and last conversation (kind ``edge``)."""
    number, count, first, previous = TaskContext.get().partitionId(), 0, None, None
    ids, convs, held = [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal count, previous, first
        rows = list(block_nodes(ids, convs, (number << 32) + count))
        if previous is None:
            first = convs[0]
        else:
            rows += boundary_counts(previous, convs[0])
        previous, count = convs[-1], count + 1
        for at in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[at:at + 10_000], _NODE)

    for b in batches:
        for i, turns in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            ids.append(i)
            convs.append([(t["high"], t["low"], t["words"]) for t in turns or ()])
            held += len(convs[-1])
            if len(ids) >= block or held >= BLOCK_TURNS:
                yield from flush()
                ids, convs, held = [], [], 0
    if ids:
        yield from flush()
    if previous is not None:
        ends = [{"kind": "edge", "block": 2 * number + i, "turns": [dict(zip(("high", "low", "words"), t)) for t in c]} for i, c in enumerate((first, previous))]
        yield pa.RecordBatch.from_pylist(ends, _NODE)


def _across_ranges(edges: DataFrame) -> DataFrame:
    """``boundary_counts`` between each range and the next one that holds anything.
    There are two rows for each task of the sort, so one task can pair them."""
    after = F.lead("turns").over(Window.orderBy("block"))
    pairs = edges.select("block", F.col("turns").alias("before"), after.alias("after")).where("block % 2 = 1 and after is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sides = ([[(t["high"], t["low"], t["words"]) for t in c] for c in b.column(x).to_pylist()] for x in ("before", "after"))
            yield pa.RecordBatch.from_pylist([r for x, y in zip(*sides) for r in boundary_counts(x, y)], _NODE)
    return pairs.mapInArrow(count, _NODE_DDL)


def _long_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each open node. They come in order, block by
    block, and pass through the digest as a stream, however many they are."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for b in batches:
            for k, packed in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = ",".join(map(str, np.frombuffer(zstandard.decompress(packed), np.int64).tolist())).encode()
                if k == key:
                    sha.update(b"," + ids)
                else:
                    if sha is not None:
                        yield pa.RecordBatch.from_pydict({"key": [key], "digest": [sha.hexdigest()]})
                    key, sha = k, hashlib.sha256(ids)
        if sha is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "digest": [sha.hexdigest()]})
    return ends.repartition("key").sortWithinPartitions("key", "block").select("key", "ends").mapInArrow(digest, "key binary, digest string")


def prefix_trie(conversations: DataFrame, block: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``conversations`` has conv_id and turns, as ``conversation_turns`` gives them;
    turns may be empty or null. A node is named by conv_id, its smallest member, and
    depth. parent_conv_id names its parent (null for the root), n_convs counts its
    members, n_children its children and n_leaves the childless nodes below it or
    itself. saved_tokens is what storing each shared turn once would save in its
    subtree, in words. ends_sha256 is the digest of the ids that end here, in order
    and joined by commas.

    Rows without a conv_id are left out. Rows that share a conv_id are conversations
    of their own. An empty table has no nodes."""
    rows = stored(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turns").cast(f"array<{TURN}>")), "turn-digests")
    rows = rows.select("conv_id", F.coalesce("turns", F.array().cast(f"array<{TURN}>")).alias("turns"))
    ranges = rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(ranges.mapInArrow(lambda batches: _range_nodes(batches, block), _NODE_DDL), "trie-nodes")

    partial = found.where("kind = 'open'")
    both = partial.unionByName(_across_ranges(found.where("kind = 'edge'")))
    merged = both.groupBy("key").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                     *(F.sum(c).alias(c) for c in _COUNTS))
    merged = merged.join(_long_digests(partial.where("ends is not null")), "key", "left")
    merged = stored(merged.withColumn("ends_sha256", F.coalesce("digest", F.lit(EMPTY))).drop("digest"), "open-nodes")

    columns = ["parent", "parent_conv_id", "conv_id", "depth", *_COUNTS, "ends_sha256"]
    nodes = found.where("kind = 'node'").select(*columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("_parent"))
    return (nodes.join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), *_COUNTS, "ends_sha256"))
