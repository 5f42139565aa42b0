"""Stored tables that grow part by part, and a store that holds each record of an endless stream once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.ranking import kept
from nextword.session import path_exists

RECORD = "file_id bigint, row_key bigint, line string"


class PartStore:
    """Tables below one folder, to which a job adds one part at a time.

    A part may write to several tables.  It counts once its name is noted as
    finished, which is one small file, so readers see all of a part or nothing.
    What a stopped job left behind is passed over.  Nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.dir = store_dir.rstrip("/")

    def read(self, name: str, schema: str) -> DataFrame:
        """The rows that finished parts wrote to a table; none before the first part."""
        paths = [f"{self.dir}/{name}", f"{self.dir}/finished"]
        if not all(path_exists(self.spark, p) for p in paths):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, part string").parquet(paths[0])
        finished = self.spark.read.schema("part string").parquet(paths[1])
        # The parts are folders, so those not finished are not even opened.
        return rows.join(F.broadcast(finished), "part", "left_semi").drop("part")

    def write(self, rows: DataFrame, name: str, part: str) -> DataFrame:
        """Write a part's rows of a table, and return them as stored."""
        path = f"{self.dir}/{name}/part={part}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, part: str) -> None:
        self.spark.createDataFrame([(part,)], "part string").coalesce(1).write.mode("append").parquet(f"{self.dir}/finished")


class RecordStore(PartStore):
    """Corpus records, each one once, whatever copies arrive and however often a batch is repeated.

    A batch is compared with the stored records of its own range of files; each
    part is sorted by file, so Parquet statistics skip the rest.  That is all the
    job needs to know of earlier batches: it keeps no state outside the store.
    A batch that is run again after a stop finds its records stored and adds none.

    ``summaries`` are tables made from the new records of every batch, such as
    their counts.  They become visible together with the records.
    """

    def __init__(self, spark: SparkSession, store_dir: str, summaries: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None):
        super().__init__(spark, store_dir)
        self.summaries = dict(summaries or {})

    def records(self) -> DataFrame:
        """``file_id, row_key, line`` of every record that has arrived."""
        return self.read("records", RECORD)

    def add(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Store the records of a batch that are not stored yet; serves as the function of ``foreachBatch``."""
        key = ["file_id", "row_key"]
        arrived = kept(batch.select(*key, "line").dropDuplicates(key))
        first, last = arrived.agg(F.min("file_id"), F.max("file_id")).first()
        if first is not None:
            here = type(self)(batch.sparkSession, self.dir, self.summaries)  # a stream has a session of its own
            known = here.records().where(F.col("file_id").between(first, last)).select(key)
            part = uuid.uuid4().hex
            new = here.write(arrived.join(known, key, "left_anti").sortWithinPartitions(key), "records", part)
            for name, summary in self.summaries.items():
                here.write(summary(new), name, part)
            here.finish(part)
        arrived.unpersist()


def start_store(stream: DataFrame, store: RecordStore, checkpoint_dir: str, available_now: bool = True):
    """Start landing a stream of corpus records in ``store``; returns the query handle.

    The checkpoint folder holds only how far the source was read.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store.add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
