"""The trie of conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share a path of the trie, so a
model that keeps its state for a prefix reads those turns once.  Totals over
subtrees come from an Euler tour: every node has an arc into it and one out of
it, and the tour links all arcs in depth-first order.  Ranking this list gives
each arc a place; running totals along the places, taken at a node's two arcs,
differ by the total over its subtree.  No subtree is ever gathered, and the
depth of the trie costs nothing.

A prefix is identified by the exclusive-or of 128-bit hashes of its turns, each
mixed with its place, which can be combined from any parts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.llm.list_ranking import list_places, running_totals
from nextword.llm.tables import written
from nextword.operators.ranking import rank_in_order, release

#: A task combines the turns of one conversation in blocks of 2**12.
_BLOCK_BITS = 12
_PREFIX = ["depth", "h1", "h2"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn, the prefix that ends with it (``depth, h1, h2``), the one before it (``b1, b2``) and its text's length."""
    ranked = rank_in_order(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("t1").asc(), F.col("t2").asc()], rank_col="depth", rank_type="bigint")
    own = written(ranked.select(
        "conv_id", "depth", "chars", F.xxhash64("depth", "t1", "t2").alias("o1"), F.xxhash64("t2", "depth", "t1").alias("o2"),
        F.shiftright(F.col("depth") - 1, _BLOCK_BITS).alias("block"),
    ), "turns")
    release(ranked)
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = own.groupBy("conv_id", F.col("block") + 1).agg(F.bit_xor("o1").alias("e1"), F.bit_xor("o2").alias("e2")).toDF("conv_id", "block", "e1", "e2")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    longer = own.where("block > 0").select("conv_id", "block").distinct()  # the first block has nothing before it
    before = blocks.withColumns({"e1": F.bit_xor("e1").over(earlier), "e2": F.bit_xor("e2").over(earlier)}).join(longer, ["conv_id", "block"], "left_semi")
    rows = own.withColumns({"h1": F.bit_xor("o1").over(within), "h2": F.bit_xor("o2").over(within)}).join(before, ["conv_id", "block"], "left")
    rows = rows.withColumns({h: F.col(h).bitwiseXOR(F.coalesce(e, F.lit(0))) for h, e in (("h1", "e1"), ("h2", "e2"))})
    return rows.select("conv_id", *_PREFIX, F.col("h1").bitwiseXOR(F.col("o1")).alias("b1"), F.col("h2").bitwiseXOR(F.col("o2")).alias("b2"), "chars")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each run of equal prefixes as one text; a prefix may have several runs."""
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in _PREFIX)))
        ids = batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        runs = [(*keys[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(keys)])]
        if runs:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*runs), (pa.int64(),) * 4 + (pa.string(),))], [*_PREFIX, "conv_id", "ids"])


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per prefix of its runs in order, fed piece by piece."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *at, ids in zip(*(batch.column(c).to_pylist() for c in [*_PREFIX, "ids"])):
            if at == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = at, sha256(ids.encode())
        yield _digests(done)
    if key:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),))], [*_PREFIX, "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per prefix, the SHA-256 of the ids of the conversations that end with it, ascending and joined by commas.

    Very many copies of a conversation end at one node.  Their ids are sorted and
    joined in many tasks; one task only feeds the joined pieces to the digest.
    """
    order = [*_PREFIX, "conv_id"]
    runs = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "depth bigint, h1 bigint, h2 bigint, conv_id bigint, ids string")
    runs = runs.repartition(*_PREFIX).sortWithinPartitions(*order)
    return runs.mapInArrow(_hash_runs, "depth bigint, h1 bigint, h2 bigint, ends_sha256 string")


def _tour(tree: DataFrame) -> DataFrame:
    """The Euler tour as a list of arcs: ``2 * node`` leads into a node, ``2 * node + 1`` out of it."""
    ranked = rank_in_order(tree.where("parent is not null").select("parent", "conv_id", "node"), ["parent"], [F.col("conv_id").asc()], rank_type="bigint")
    siblings = written(ranked.select("parent", "node", "rank"), "siblings")
    release(ranked)
    following = siblings.select("parent", (F.col("rank") - 1).alias("rank"), F.col("node").alias("sibling"))
    leaving = siblings.join(following, ["parent", "rank"], "left").select(
        (2 * F.col("node") + 1).alias("item"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next")
    )
    first = siblings.where("rank = 1").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    entering = tree.join(first, "node", "left").select((2 * F.col("node")).alias("item"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"))
    end = tree.where("parent is null").select((2 * F.col("node") + 1).alias("item"), F.lit(None).cast("bigint").alias("next"))
    return written(entering.unionByName(leaving).unionByName(end), "tour")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations ``conv_id, turn, role, text``.

    A node of depth d stands for the first d turns; the root, of depth 0, for
    none.  Returned are ``conv_id`` (the smallest conversation that begins so;
    with ``depth`` it names the node), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (over the subtree, the characters of each node's last text
    times the conversations that need not read it again) and ``ends_sha256``
    (digest of the ids of the conversations that end here).

    Turns without a number come first; turns with the same number, and repeated
    rows, follow each other in an order that depends only on their content.
    Null roles and texts count as empty; rows without a conversation are left
    out.  ``conversations`` may add ids without any turn.  No conversation at
    all gives no node.  Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(role, text).alias("t1"), F.xxhash64(text, F.lit(1), role).alias("t2"), F.length(text).cast("bigint").alias("chars"))
    paths = written(_prefixes(rows), "prefixes")
    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id")).distinct()
    zero = F.lit(0).cast("bigint")
    starts = ids.select("conv_id", *(zero.alias(c) for c in (*_PREFIX, "b1", "b2", "chars")))
    members = written(paths.unionByName(starts), "members")

    nodes = members.groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.max("b1").alias("b1"), F.max("b2").alias("b2"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("b1"), F.col("h2").alias("b2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = written(nodes.join(above, ["depth", "b1", "b2"], "left"), "tree")

    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = written(tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "tree")
    values = tree.select("node", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    arcs = list_places(_tour(tree)).select("place", F.shiftright("item", 1).alias("node"), (F.col("item") % 2 == 1).alias("out")).join(values, "node")
    # The value of a node counts on the way out, so a subtree's total is what was added since the way in.
    arcs = arcs.withColumns({v: F.when(F.col("out"), F.col(v)).otherwise(0) for v in ("leaves", "saved")})
    sums = running_totals(arcs, "place", ["leaves", "saved"])
    change = lambda v: F.sum(F.when(F.col("out"), F.col(v)).otherwise(-F.col(v)))
    totals = sums.groupBy("node").agg(change("leaves").alias("n_leaves"), change("saved").alias("saved_tokens"))

    last = members.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("p")).select("conv_id", "p.*")
    found = tree.join(totals, "node").join(_end_digests(last), _PREFIX, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
