"""Keeping results current as new corpus files land.

Two stores, both plain folders of parquet below a store folder:

* ``CountsStore``: a counts table keyed by trigram.  Each commit merges the
  accepted records of newly landed files (in ``landed_at`` order, ties by
  file id, files missing from the manifest last) into a new version of the
  table, then appends the merged file ids to a log.  Files in the log are
  skipped, so merging a file twice changes nothing.
* ``PredictionStore``: per-file fold counts (``gram, c0, c1`` for each file).
  Folds restart in every file, so a file's fold counts never change once it
  has landed and are computed only once.  A refresh sums the stored per-file
  counts, recomputes every estimate (they depend on the whole corpus) and
  publishes a new version of the prediction table; a pointer file names the
  published version; publishing renames a new pointer into place.

Nothing is overwritten or deleted: every commit writes new folders.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.operators.counting import count_ngrams
from nextword.operators.folds import gram_counts_by_fold
from nextword.plans.estimation import Estimation
from nextword.session import list_dir, mkdirs, path_exists, read_marker, rename, write_marker
from nextword.sources.corpus import accepted_copies, accepted_records


def landing_order(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """``file_id, landed_at, seq``: the files of the corpus in landing order.

    One row per file, so this is a small table of metadata.
    """
    files = raw.select("file_id").distinct()
    joined = files.join(manifest.select("file_id", "landed_at"), "file_id", "left")
    return joined.select("file_id", "landed_at").orderBy(F.col("landed_at").asc_nulls_last(), "file_id")


def records_of(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``raw`` that belong to ``files``.

    ``files`` has one small row per file and is broadcast; a shuffle by file
    would bring all records of a file into one task.
    """
    return raw.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")


def _pending_files(raw: DataFrame, manifest: DataFrame, done: DataFrame | None) -> DataFrame:
    """``file_id, order_in_commit`` of the files not merged yet."""
    order = landing_order(raw, manifest)
    if done is not None:
        order = order.join(done.select("file_id"), "file_id", "left_anti")
    place = F.row_number().over(Window.orderBy(F.col("landed_at").asc_nulls_last(), "file_id")) - 1
    return order.select("file_id", place.cast("bigint").alias("order_in_commit"))


class CountsStore:
    """A stored trigram counts table that new files are merged into."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.dir = store_dir.rstrip("/")

    def _log_dir(self) -> str:
        return f"{self.dir}/merged_files"

    def merged_files(self) -> DataFrame | None:
        if not path_exists(self.spark, self._log_dir()):
            return None
        return self.spark.read.parquet(self._log_dir())

    def current_version(self) -> str | None:
        log = self.merged_files()
        if log is None:
            return None
        row = log.agg(F.max_by("version", "commit_seq").alias("v")).first()
        return row.v if row else None

    def table(self) -> DataFrame:
        """``gram, r`` as of the last commit (empty before the first)."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], "gram string, r long")
        return self.spark.read.parquet(f"{self.dir}/versions/{version}")

    def merge(self, raw: DataFrame, manifest: DataFrame, files_per_commit: int | None = None) -> DataFrame:
        """Merge every file not merged yet, in landing order; returns the table."""
        pending = _pending_files(raw, manifest, self.merged_files())
        if files_per_commit is None:
            self._commit(raw, pending)
            return self.table()
        while True:
            first = _pending_files(raw, manifest, self.merged_files()).where(F.col("order_in_commit") < files_per_commit)
            if not self._commit(raw, first):
                return self.table()

    def _commit(self, raw: DataFrame, files: DataFrame) -> bool:
        """Merge these files with one scan of the corpus; False if there are none."""
        if files.isEmpty():
            return False
        delta = count_ngrams(accepted_records(records_of(raw, files)))
        merged = self.table().unionByName(delta).groupBy("gram").agg(F.sum("r").cast("bigint").alias("r"))
        version = f"v-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(f"{self.dir}/versions/{version}")
        log = self.merged_files()
        seq = 0 if log is None else int(log.agg(F.max("commit_seq")).first()[0]) + 1
        entries = files.select("file_id", F.lit(version).alias("version"), F.lit(seq).cast("bigint").alias("commit_seq"), "order_in_commit")
        entries.write.mode("append").parquet(self._log_dir())
        return True


class PredictionStore:
    """Per-file fold counts and the published prediction table."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.dir = store_dir.rstrip("/")

    def _folds_dir(self) -> str:
        return f"{self.dir}/file_folds"

    def stored_files(self) -> DataFrame | None:
        log = f"{self.dir}/stored_files"
        if not path_exists(self.spark, log):
            return None
        return self.spark.read.parquet(log)

    def store_new_files(self, raw: DataFrame, manifest: DataFrame, landed_until=None) -> None:
        """Compute and keep the fold counts of files that landed and are not stored yet."""
        order = landing_order(raw, manifest)
        if landed_until is not None:
            order = order.where(F.col("landed_at") <= F.lit(landed_until))
        done = self.stored_files()
        if done is not None:
            order = order.join(done.select("file_id"), "file_id", "left_anti")
        files = order.select("file_id")
        if files.isEmpty():
            return
        batch = f"b-{uuid.uuid4().hex}"
        per_file = gram_counts_by_fold(accepted_copies(records_of(raw, files)), keep=["file_id"])
        per_file.write.mode("errorifexists").parquet(f"{self._folds_dir()}/batch={batch}")
        files.select("file_id", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{self.dir}/stored_files")

    def refresh(self, raw: DataFrame, manifest: DataFrame, landed_until=None) -> DataFrame:
        """Store new files' fold counts, recompute all estimates and publish the table."""
        self.store_new_files(raw, manifest, landed_until)
        done = self.stored_files()
        if done is None:
            grams = self.spark.createDataFrame([], "gram string, c0 long, c1 long")
        else:
            # A file stored twice (a retried batch) counts once: keep one batch per file.
            keep = done.groupBy("file_id").agg(F.min("batch").alias("batch"))
            batches = sorted({r.batch for r in done.select("batch").distinct().collect()})
            # Naming the batch folders makes each refresh's plan distinct, so
            # cached data of an earlier refresh is never taken for this one.
            stored = self.spark.read.option("basePath", self._folds_dir()).parquet(
                *[f"{self._folds_dir()}/batch={b}" for b in batches]
            )
            stored = stored.join(keep, ["file_id", "batch"], "left_semi")
            grams = stored.groupBy("gram").agg(
                F.sum("c0").cast("bigint").alias("c0"), F.sum("c1").cast("bigint").alias("c1")
            )
        est = Estimation(grams)
        predictions = est.predictions
        version = f"p-{uuid.uuid4().hex}"
        predictions.write.mode("errorifexists").parquet(f"{self.dir}/published/{version}")
        self._point_to(version)
        est.release()
        return self.published()

    def _point_to(self, version: str) -> None:
        # Pointers are never replaced: a new one is written aside and renamed
        # into place, and readers take the newest, so publishing is atomic.
        stamp = f"{time.time_ns():020d}"
        tmp = f"{self.dir}/_pointer_tmp-{uuid.uuid4().hex}"
        write_marker(self.spark, tmp, json.dumps({"version": version}))
        if not path_exists(self.spark, f"{self.dir}/pointers"):
            mkdirs(self.spark, f"{self.dir}/pointers")
        rename(self.spark, tmp, f"{self.dir}/pointers/{stamp}")

    def published(self) -> DataFrame:
        """The published prediction table in global order."""
        newest = list_dir(self.spark, f"{self.dir}/pointers")[-1]
        version = json.loads(read_marker(self.spark, f"{self.dir}/pointers/{newest}"))["version"]
        table = self.spark.read.parquet(f"{self.dir}/published/{version}")
        return table.orderBy("ctx", F.col("p").desc(), "gram")

    def versions(self) -> list[str]:
        return list_dir(self.spark, f"{self.dir}/published")


def published_table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a refresh changes: ``gram, change, old_p, new_p, old_rank, new_rank``.

    ``change`` is ``added`` (only in ``new``), ``removed`` (only in ``old``) or
    ``changed`` (in both, with another probability or rank).  Unchanged
    trigrams give no row.  A full outer join on the trigram; both tables are
    shuffled once.
    """
    o = old.select("gram", F.col("p").alias("old_p"), F.col("rank").alias("old_rank"))
    n = new.select("gram", F.col("p").alias("new_p"), F.col("rank").alias("new_rank"))
    joined = o.join(n, "gram", "full_outer")
    change = (
        F.when(F.col("old_rank").isNull(), F.lit("added"))
        .when(F.col("new_rank").isNull(), F.lit("removed"))
        .when(~F.col("old_p").eqNullSafe(F.col("new_p")) | (F.col("old_rank") != F.col("new_rank")), F.lit("changed"))
    )
    return joined.select("gram", change.alias("change"), "old_p", "new_p", "old_rank", "new_rank").where(
        F.col("change").isNotNull()
    )
