"""Documents linked by the Jaccard similarity of their word n-gram sets.

The incidence matrix (documents by distinct n-grams) is multiplied with its
transpose in blocks, and a pair is a link when its overlap count reaches the
bound that the two set sizes give.  Only blocks that can hold a link are
multiplied:

1.  Documents with equal sets are one row of the matrix.
2.  For similarity t, two sets of a and b n-grams differ in at most
    ``(1 - t) / (1 + t) * (a + b)`` of them.  The columns are cut into a few more
    blocks than that, so linked documents agree completely in a few column
    blocks at least.  Rows are grouped by the hash of each of their column
    blocks.  Blocks that are empty or hold only n-grams of very frequent
    passages are left out where more blocks must agree than a row has of those.
    So no link is lost, and unrelated documents do not meet.
3.  Documents that meet, directly or over others, form a cluster.  A few shared
    passages can tie very many unlike documents together, so a cluster of more
    than one block of rows is first cut into those whose rare n-grams meet.
4.  The rows of each cluster are multiplied with each other in blocks of bounded
    size.  A block returns the number of links of each of its rows, weighted by equal
    rows, and a spanning set of the links, from which the groups are built.

A row is sent to as many tasks as its cluster has blocks of rows; pairs never
leave the task that compares them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.llm.components import connected_components, spanning_links
from nextword.llm.tables import read_table, text_rows, without, written
from nextword.llm.words import mix, shingle_hashes, word_hashes

#: Rows of one block of the product; a task holds two such blocks.
BLOCK_ROWS = 1024
#: Columns multiplied at once.
BLOCK_COLUMNS = 2048
#: Up to this many cluster members (40 bytes each) are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_ROWS = 800_000
#: Documents, about, in which frequent passages are looked for.  They only save work; links do not depend on them.
SAMPLE_ROWS = 10_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each class, the most n-grams in which linked sets differ, and the number of column blocks.

    A set can only be linked with sets of its own and the next class.
    """
    first, differ, blocks, low = [], [], [], 1
    while low < 2**40:
        high = low * 100 // percent
        most = high + high * 100 // percent  # sizes of the largest pair
        k = (100 - percent) * most // (100 + percent)
        count = k + 1
        for _ in range(20):  # room for the blocks that are empty by chance
            count = k + 1 + math.ceil(1.5 * count * math.exp(-low / count))
        first.append(low)
        differ.append(k)
        blocks.append(count)
        low = high + 1
    return np.array(first), np.array(differ), np.array(blocks)


def column_block_keys(grams: np.ndarray, percent: int, frequent: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the column blocks of a sorted n-gram set, for its own and the previous size class.

    ``frequent`` (sorted) are n-grams of passages that many documents share.
    Any choice of them gives the same links.
    """
    if not len(grams):
        return np.empty(0, dtype=np.uint64)
    first, differ, blocks = _size_classes(percent)
    own = int(np.searchsorted(first, len(grams), "right")) - 1
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams + _STEP))))
    rare = np.ones(len(grams), dtype=np.int64)
    if frequent is not None and len(frequent):
        rare = (frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] != grams).astype(np.int64)
    rare = np.concatenate(([0], np.cumsum(rare)))
    keys = []
    for kind in (own, own - 1):
        if kind < 0 or not differ[kind]:  # such sets must be equal, and equal sets are one row already
            continue
        count = int(blocks[kind])
        width = np.uint64((2**64 - 1) // count + 1)
        edges = np.append(np.searchsorted(grams, np.arange(count, dtype=np.uint64) * width), len(grams))
        part = np.arange(count, dtype=np.uint64) + np.uint64(kind << 40)
        found = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(part))
        telling = rare[edges[1:]] > rare[edges[:-1]]
        # Linked sets agree in count - differ blocks or more, and a block that tells nothing does so in both.
        keys.append(found[telling] if count - telling.sum() < count - differ[kind] else found)
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _describe(size: int, percent: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_rows(batches, "id", "text"):
            sets = [shingle_hashes(word_hashes(t), size) for t in texts]
            yield pa.record_batch(
                {
                    "id": pa.array(ids, pa.int64()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "s1": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    "s2": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    "keys": _lists([column_block_keys(s, percent, frequent) for s in sets]),
                }
            )

    return run


def _frequent_grams(docs: DataFrame, size: int) -> np.ndarray:
    """N-grams found three times or more in a bounded sample of documents, at most a third of the sample's."""
    every = max(1, docs.count() // SAMPLE_ROWS)
    sample = docs.where(F.pmod(F.xxhash64("id", F.lit(size)), F.lit(every)) == 0).select(F.lit(0).cast("bigint").alias("cluster"), "id", "text")
    grams = sample.mapInArrow(_gram_sets(size), "cluster bigint, id bigint, grams array<bigint>").select(F.explode("grams").alias("gram"))
    found = grams.groupBy("gram").count().where("count > 2").select("gram").toArrow()
    return np.sort(found.column("gram").to_numpy().view(np.uint64))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: each document with the first one of its key.

    The keys at both ends of a partition may go on in the next one; their first
    documents come out with the key, to be matched across partitions.
    """
    last_key = leader = None
    border = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        new = np.concatenate(([last_key is None or keys[0] != last_key], keys[1:] != keys[:-1]))
        if last_key is None:
            border.append((int(keys[0]), int(ids[0])))
        starts = np.flatnonzero(new)
        leaders = np.concatenate(([leader if leader is not None else 0], ids[starts]))[np.cumsum(new)]
        pairs = np.unique(np.stack((ids[~new], leaders[~new]), axis=1), axis=0)
        yield pa.record_batch({"key": pa.nulls(len(pairs), pa.int64()), "a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})
        last_key, leader = keys[-1], leaders[-1]
    if last_key is not None:
        border.append((int(last_key), int(leader)))
        yield pa.record_batch({"key": pa.array([k for k, _ in border], pa.int64()), "a": pa.array([i for _, i in border], pa.int64()), "b": pa.array([i for _, i in border], pa.int64())})


def _gram_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clusters, ids, texts in text_rows(batches, "cluster", "id", "text"):
            sets = [shingle_hashes(word_hashes(t), size) for t in texts]
            yield pa.record_batch({"cluster": pa.array(clusters, pa.int64()), "id": pa.array(ids, pa.int64()), "grams": _lists(sets)})

    return run


def _member_sets(size: int):
    """The n-gram sets of cluster members; a repeated id's other texts have another sum and are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (texts,) = next(text_rows(iter([batch]), "text"))
            sets = [shingle_hashes(word_hashes(t), size) for t in texts]
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
            found = {"cluster": batch.column("cluster"), "id": batch.column("id"), "s1": pa.array(sums), "rows": batch.column("rows"), "blocks": batch.column("blocks"), "grams": _lists(sets)}
            yield pa.record_batch(found).filter(pa.array(sums == batch.column("sum").to_numpy()))

    return run


def overlap_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every row set with every column set, summed over blocks of n-grams."""
    sizes = np.array([len(s) for s in rows + columns])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    gram = np.concatenate(rows + columns)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    place = np.cumsum(np.concatenate(([False], gram[1:] != gram[:-1])))
    left = owner < len(rows)
    useful = (np.bincount(place[left], minlength=place[-1] + 1) > 0) & (np.bincount(place[~left], minlength=place[-1] + 1) > 0)
    keep = useful[place]
    place, owner = (np.cumsum(useful) - 1)[place[keep]], owner[keep]
    counts = np.zeros((len(rows), len(columns)), dtype=np.int64)
    cuts = np.searchsorted(place, np.arange(0, int(useful.sum()) + BLOCK_COLUMNS, BLOCK_COLUMNS))
    for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        block = np.zeros((len(sizes), BLOCK_COLUMNS), dtype=np.float32)
        block[owner[low:high], place[low:high] - k * BLOCK_COLUMNS] = 1
        counts += np.rint(block[: len(rows)] @ block[len(rows) :].T).astype(np.int64)
    return counts


def _product(percent: int):
    """Of one block: ``a, s1, n`` for a row's number of links, and ``a, b`` for links that connect all linked rows."""

    def run(table: pa.Table) -> pa.Table:
        side, ids, s1, weight = (table.column(c).to_numpy() for c in ("side", "id", "s1", "rows"))
        sets = [np.asarray(s.values).view(np.uint64) for s in table.column("grams").combine_chunks()]
        within = side[0] == 0
        rows = np.flatnonzero(side <= 0)
        columns = rows if within else np.flatnonzero(side > 0)
        a = b = seen = n = np.empty(0, dtype=np.int64)
        if len(rows) and len(columns):
            both = overlap_counts([sets[i] for i in rows], [sets[i] for i in columns])
            sizes = np.array([len(s) for s in sets])
            linked = 100 * both >= percent * (sizes[rows][:, None] + sizes[columns][None, :] - both)
            if within:
                np.fill_diagonal(linked, False)
            i, j = spanning_links(linked)
            a, b = ids[rows[i]], ids[columns[j]]
            found = np.zeros(len(ids), dtype=np.int64)
            found[rows] = linked @ weight[columns]
            if not within:
                found[columns] = weight[rows] @ linked
            seen = np.flatnonzero(found)
            n = found[seen]
        none = lambda x: pa.nulls(len(x), pa.int64())
        column = lambda x, y: pa.chunked_array([x, y], pa.int64())
        return pa.table(
            {
                "a": column(pa.array(a), pa.array(ids[seen])), "b": column(pa.array(b), none(seen)),
                "s1": column(none(a), pa.array(s1[seen])), "n": column(none(a), pa.array(n)),
            }
        )

    return run


def _closer_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``id, cluster``: smaller clusters of the rows ``id, s1, grams`` that still hold all links; rows that link with nothing are left out.

    Linked sets share ``percent`` of the n-grams of each.  So in one common order
    of all n-grams, the first one that both have is among the first
    ``100 - percent`` percent and one more of each.  The order begins with the
    rarest, which unlike documents do not share; those of a single row need no
    partner and only use up its places.
    """
    grams = sets.select("id", "s1", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    row = Window.partitionBy("id", "s1")
    places = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.count("*").over(row))
    first = grams.join(shared, "gram").select("id", "gram", places.alias("places"), F.row_number().over(row.orderBy("rows", "gram")).alias("place"))
    first = written(first.where("place <= places").select("gram", "id"), "rare-grams")
    meetings = first.join(first.groupBy("gram").agg(F.min("id").alias("b")), "gram").select(F.col("id").alias("a"), "b")
    return connected_components(meetings).select(F.col("node").alias("id"), F.col("component").alias("cluster"))


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks of rows that each one's ``cluster`` has."""
    return members.join(members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "cluster")


def _links(documents: DataFrame, meetings: DataFrame, copies: DataFrame, size: int, percent: int) -> DataFrame:
    """Numbers of links and connecting links (see ``_product``) of all documents that meet."""
    clusters = connected_components(meetings).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    distinct = copies.select(F.col("first").alias("id"), F.col("s1").alias("sum"), "rows")
    members = _with_blocks(written(clusters.join(distinct, "id"), "clusters"))
    small = members.count() <= BROADCAST_ROWS
    texts = documents.join(F.broadcast(members) if small else members, "id")
    sets = texts.select("cluster", "id", "text", "sum", "rows", "blocks").mapInArrow(_member_sets(size), "cluster bigint, id bigint, s1 bigint, rows bigint, blocks int, grams array<bigint>")
    sets = written(sets.dropDuplicates(["id", "s1"]), "sets")
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        closer = _with_blocks(written(large.select("id", "s1").join(_closer_clusters(large, percent), "id"), "closer-clusters"))
        sets = sets.where("blocks = 1").unionByName(large.drop("cluster", "blocks").join(closer, ["id", "s1"]))
    own = F.pmod(F.xxhash64("id", "s1"), "blocks").cast("int")
    spread = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # One key of its own, or Spark would leave all blocks of a cluster where the cluster is.
    block = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    blocked = spread.select(block, F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "id", "s1", "rows", "grams")
    return written(blocked.groupBy("block").applyInArrow(_product(percent), "a bigint, b bigint, s1 bigint, n bigint"), "product")


def similarity_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by similar n-gram sets.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.  Two
    documents link when their sets of distinct ``size``-word runs have a Jaccard
    similarity of at least ``percent`` / 100.  A text of fewer words is one run;
    null and blank texts have an empty set and link with nothing.

    Returns ``id_col, n_shingles, component_id, n_links`` for every row.  The
    component is the smallest id reachable over links, ``n_links`` the number of
    other rows that the row links with.  Repeated ids get the same component;
    rows without an id have none, and no links.  Other columns of ``docs`` are
    not read.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = written(source.mapInArrow(_describe(size, percent, _frequent_grams(source, size)), "id bigint, n_shingles bigint, s1 bigint, s2 bigint, keys array<bigint>"), "shingles")
    real = described.where("n_shingles > 0 and id is not null")
    copies = real.groupBy("s1", "s2", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    row = F.xxhash64("id", "s1").alias("row")  # an id can be repeated with another text
    later = real.select("id", "s1", "s2", "n_shingles").join(copies.where("rows > 1"), ["s1", "s2", "n_shingles"]).where("id <> first").select(row)
    keyed = without(real.select("id", "keys", row), later, "row").select(F.explode("keys").alias("key"), "id")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    met = written(keyed.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id").mapInArrow(_meetings, "key bigint, a bigint, b bigint"), "meetings")
    border = met.where("key is not null").select("key", "a").distinct()
    across = border.join(border.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b")
    found = _links(source, met.where("key is null").select("a", "b").unionByName(across), copies, size, percent)
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    numbers = found.where("n is not null").groupBy(F.col("a").alias("first"), "s1").agg(F.sum("n").alias("others"))
    labelled = copies.join(groups, "first", "left").join(numbers, ["first", "s1"], "left").select(
        "s1", "s2", F.col("n_shingles").alias("n"), F.coalesce("component", "first").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("rows") - 1).alias("links")
    )
    same = (described.s1 == labelled.s1) & (described.s2 == labelled.s2) & (described.n_shingles == labelled.n)
    known = F.col("id").isNotNull()
    component, links = F.when(known, F.coalesce("component", "id")), F.when(known, F.coalesce("links", F.lit(0))).otherwise(0)
    return described.join(labelled, same, "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), links.alias("n_links"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components and numbers of links of documents whose 3-word shingle sets have a similarity of 0.9 or more."""
    return similarity_components(read_table(spark, folder, "documents"))
