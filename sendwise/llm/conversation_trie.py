"""A trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every turn becomes a number.  Conversations are dealt to tasks by ranges of
their turn numbers, so each task holds a run of the sorted corpus.  There the
numbers form padded matrices; after a lexical sort, a node begins wherever a
column or one before it changes, and sums over these runs describe the nodes.
Only the nodes on the two edges of a run can go on in other tasks; they are
joined by their prefix afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.llm.common import saved
from sendwise.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 2_000_000
_PADDING = np.iinfo(np.int64).min
_BLOCK = 16
_NODE = [
    ("shard", pa.int32()),
    ("side", pa.int32()),
    ("depth", pa.int64()),
    ("conv_id", pa.int64()),
    ("parent_side", pa.int32()),
    ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()),
    ("n_children", pa.int64()),
    ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()),
    ("words", pa.int64()),
    ("ends", pa.string()),
    ("prefix", pa.binary()),
    ("parent_prefix", pa.binary()),
]
_NODE_SCHEMA = (
    "shard int, side int, depth bigint, conv_id bigint, parent_side int, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, words bigint, ends string, prefix binary, parent_prefix binary"
)
_CLOSED, _FIRST, _LAST, _BOTH = 0, 1, 2, 3


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Give every turn of ``conv_id, turn, role, text`` a number that equal roles and texts share.

    Returns ``conv_id, turn, turn_id, words``.  A null role or text is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The smallest number fills up short conversations and belongs to no turn.
    number = F.greatest(F.xxhash64(role, text), F.lit(_PADDING + 1))
    return turns.select("conv_id", "turn", number.alias("turn_id"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))


def _sorted_levels(ids: np.ndarray, first: np.ndarray, size: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, list]:
    """Sort conversations by their turns, shorter ones and smaller ids first, and find where nodes start.

    Turns are taken in blocks of columns, each for the conversations that reach
    it.  Returns the order and for each depth the sorted places of its
    conversations and a mask of those that start a node.
    """
    order, levels = np.arange(len(size)), []
    at, group = np.arange(len(size)), np.zeros(len(size), np.int64)
    for start in range(0, int(size.max(initial=0)) + 1, _BLOCK):
        rows = order[at]
        columns = np.arange(start, start + _BLOCK)
        inside = columns < size[rows, None]
        block = np.full(inside.shape, _PADDING)
        block[inside] = ids[(first[rows, None] + columns)[inside]]
        longer = size[rows] > start + _BLOCK
        moved = np.lexsort((conv[rows], longer, *block.T[::-1], group))
        order[at], block, inside, longer = rows[moved], block[moved], inside[moved], longer[moved]
        changed = np.ones(block.shape, bool)
        changed[1:] = (block[1:] != block[:-1]) | (group[1:] != group[:-1])[:, None]
        changed = np.logical_or.accumulate(changed, axis=1)
        levels += [(at[inside[:, i]], changed[inside[:, i], i]) for i in range(_BLOCK) if inside[:, i].any()]
        if not longer.any():
            break
        at, group = at[longer], np.cumsum(changed[:, -1])[longer]
    return order, levels


def _shard_nodes(shard: int, conv: np.ndarray, size: np.ndarray, ids: np.ndarray, words: np.ndarray) -> Iterator[dict]:
    """All nodes of one run of the sorted corpus, from the deepest to the root, a dictionary of columns for each depth.

    Nodes that may go on in other shards say on which side they lie, and their
    sums leave out the other nodes of this kind.
    """
    n = len(conv)
    first = np.cumsum(size) - size
    order, levels = _sorted_levels(ids, first, size, conv)
    conv, size, first = conv[order], size[order], first[order]
    said = list(map(str, conv.tolist()))
    prefixes = {}
    for side, row in ((_FIRST, 0), (_LAST, n - 1)):
        digest = xxhash.xxh3_128()
        prefixes[side] = [digest.digest()]
        for k in range(size[row]):
            digest.update(ids[first[row] + k].tobytes())
            prefixes[side].append(digest.digest())
    starts = [np.zeros(1, np.int64), *(at[new] for at, new in levels)]
    below = None
    for depth in range(len(levels), -1, -1):
        places = levels[depth - 1][0] if depth else np.arange(n)
        begin = np.searchsorted(places, starts[depth])
        count = np.diff(np.append(begin, len(places)))
        m = len(begin)
        side = np.zeros(m, np.int32)
        side[0] |= _FIRST * (places[0] == 0)
        side[-1] |= _LAST * (places[-1] == n - 1)
        closed = side == _CLOSED
        children, leaves, spared = (np.zeros(m, np.int64) for _ in range(3))
        if below is not None:
            for total, values in zip((children, leaves, spared), below[1:], strict=True):
                np.add.at(total, below[0], values)
        text_words = words[first[starts[depth]] + depth - 1] if depth else np.zeros(1, np.int64)
        leaves[closed & (children == 0)] = 1
        spared[closed] += ((count - 1) * text_words)[closed]
        # Conversations that end in a node come first there.
        ended = np.add.reduceat((size[places] == depth).astype(np.int64), begin)
        ends = [",".join(said[p] for p in places[b : b + e].tolist()) if e else "" for b, e in zip(begin.tolist(), ended.tolist(), strict=True)]
        ends = [hashlib.sha256(e.encode()).hexdigest() if c else e for c, e in zip(closed.tolist(), ends, strict=True)]
        smallest = np.minimum.reduceat(conv[places], begin)
        name = lambda s, d: None if s == _CLOSED else prefixes[_LAST if s == _LAST else _FIRST][d]
        if depth:
            parent = np.searchsorted(starts[depth - 1], starts[depth], "right") - 1
            above = levels[depth - 2][0] if depth > 1 else np.arange(n)
            edge = np.zeros(len(starts[depth - 1]), np.int32)
            edge[0] |= _FIRST * (above[0] == 0)
            edge[-1] |= _LAST * (above[-1] == n - 1)
            parent_side = edge[parent]
            upper = np.minimum.reduceat(conv[above], np.searchsorted(above, starts[depth - 1]))[parent]
            below = parent, closed.astype(np.int64), leaves, spared
        else:
            parent_side, upper = np.zeros(m, np.int32), np.zeros(m, np.int64)
        yield {
            "shard": np.full(m, shard, np.int32), "side": side, "depth": np.full(m, depth), "conv_id": smallest,
            "parent_side": parent_side, "parent_conv_id": np.ma.array(upper, mask=(parent_side != _CLOSED) | (depth == 0)),
            "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_tokens": spared, "words": text_words, "ends": ends,
            "prefix": [name(s, depth) for s in side.tolist()],
            "parent_prefix": [name(s, depth - 1) if depth else None for s in side.tolist()],
        }


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, sizes, ids, words = [], [], [], []
    for batch in batches:
        turns = batch.column(1)
        conv.append(batch.column(0).to_numpy())
        sizes.append(np.diff(turns.offsets.to_numpy()))
        parts = turns.flatten()
        ids.append(parts.field(0).to_numpy())
        words.append(parts.field(1).to_numpy())
    if sum(map(len, conv)):
        shard = TaskContext.get().partitionId()
        for level in _shard_nodes(shard, *(np.concatenate(x) for x in (conv, sizes, ids, words))):
            yield pa.RecordBatch.from_arrays([pa.array(level[name], kind) for name, kind in _NODE], [name for name, _ in _NODE])


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of one node after the other, part by part; all parts of a node follow each other."""
    current, digest, started = None, None, False
    done = lambda: pa.RecordBatch.from_pydict({"prefix": [current], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for prefix, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if prefix != current:
                if current is not None:
                    yield done()
                current, digest, started = prefix, hashlib.sha256(), False
            digest.update((("," if started else "") + ends).encode())
            started = True
    if current is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all prefixes of conversations, one row for each node.

    ``turns`` comes from ``numbered_turns``; a conversation's turns follow each
    other by ``turn``, null first, and equal ones by number.  ``conversations``
    may name further ``conv_id`` that have no turns.  Returns ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``, the members;
    ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, the words
    that needn't be read again when every node's turn is read once;
    ``ends_sha256`` of the sorted ids of the conversations that end here.

    Rows without ``conv_id`` are left out, repeated rows are turns of their own
    and other columns are ignored.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "turn_id", "words")
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    listed = listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["turn_id"], t["words"])).alias("turns"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(listed, "conv_id", "left_anti")
        listed = listed.union(silent.select("conv_id", F.array().cast(listed.schema["turns"].dataType)))
    listed = saved(listed, "conversations")
    total = listed.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))
    # A third of the conversations may be equal; their ids deal them to several shards.
    runs = listed.withColumn("ids", F.col("turns.turn_id")).repartitionByRange(shards, "ids", "conv_id")
    nodes = saved(runs.select("conv_id", "turns").mapInArrow(_nodes, _NODE_SCHEMA), "nodes")

    edges = nodes.where(F.col("side") != _CLOSED)
    joined = saved(
        edges.groupBy("prefix").agg(
            F.any_value("parent_prefix").alias("parent_prefix"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.sum("n_children").alias("n_children"), F.any_value("words").alias("words"), F.min("shard").alias("owner"),
        ),
        "edges",
    )
    more = joined.where("parent_prefix is not null").groupBy(F.col("parent_prefix").alias("prefix")).agg(F.count("*").alias("more"))
    joined = joined.join(more, "prefix", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = joined.select("prefix", "owner", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("spared"))
    path = edges.select("shard", "side", "depth", "prefix", "n_leaves", "saved_tokens").join(own, "prefix")

    def below(value: str) -> Column:
        """The sum of a shard's own edge nodes at and below each edge node; those of both edges have all others below them."""
        counted = F.when(F.col("shard") == F.col("owner"), F.col(value)).otherwise(0)
        over = lambda *keys: F.sum(counted).over(Window.partitionBy(*keys).orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0))
        return F.when(F.col("side") == _BOTH, over("shard")).otherwise(over("shard", "side"))

    sums = path.select("prefix", (F.col("n_leaves") + below("leaf")).alias("n_leaves"), (F.col("saved_tokens") + below("spared")).alias("saved_tokens"))
    sums = sums.groupBy("prefix").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = edges.where("ends <> ''").select("prefix", "ends", "shard").repartition("prefix").sortWithinPartitions("prefix", "shard")
    ends = ends.select("prefix", "ends").mapInArrow(_joined_ends, "prefix binary, ends_sha256 string")
    parents = joined.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    open_nodes = (
        joined.join(parents, "parent_prefix", "left")
        .join(sums, "prefix")
        .join(ends, "prefix", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
    depths = edges.select("prefix", "depth").distinct()
    places = edges.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), "prefix")
    places = places.join(joined.select("prefix", F.col("conv_id").alias("edge_conv_id")), "prefix").drop("prefix")
    closed = (
        nodes.where(F.col("side") == _CLOSED)
        .join(places, ["shard", "parent_side", "depth"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "edge_conv_id"))
        .withColumnRenamed("ends", "ends_sha256")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return open_nodes.join(depths, "prefix").select(columns).union(closed.select(columns))


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of the ``conversations`` table of a folder of tables."""
    return prefix_trie(numbered_turns(spark.read.parquet(table_path(tables_dir, "conversations"))))
