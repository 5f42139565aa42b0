"""Streaming counts survive a restart; stores merge files once; refreshes end at the full table."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from nextword.operators.counting import count_ngrams, corpus_size
from nextword.plans.estimation import corpus_estimation
from nextword.schemas import NGRAM_FILES, NGRAM_LINES
from nextword.sources.corpus import accepted_records
from nextword.streaming import counts as sc
from nextword.streaming.incremental import CountsStore, PredictionStore
from nextword.streaming.parts import RecordStore
from tests.fixtures import heb, worked_lines


def _write_file(folder, name, rows):
    """One parquet file landing in the stream's folder."""
    table = pa.table(
        {
            "file_id": pa.array([r[0] for r in rows], pa.int64()),
            "row_key": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}")


def _write_batches(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start=start):
        _write_file(folder, f"batch-{i:03d}.parquet", rows)


def test_stream_counts_with_late_copies_and_restart(spark, scratch_dir):
    rows = worked_lines()
    # Copies of early records arrive in a later batch, and a second file arrives last.
    batches = [rows[:9], rows[9:] + rows[2:5], [(7, 1, heb("a b c") + "\t1"), (7, 2, "\t\t")] + rows[:3]]
    source = scratch_dir / "source"
    source.mkdir()
    table, checkpoint = str(scratch_dir / "table"), str(scratch_dir / "checkpoint")
    _write_batches(spark, str(source), batches[:1])
    stream = sc.corpus_stream(spark, str(source), max_files_per_trigger=1)
    sc.run_to_end(sc.start_trigram_counts(stream, table, checkpoint))
    # Stopped; more files land; the query is started again on the same checkpoint.
    _write_batches(spark, str(source), batches[1:], start=1)
    stream = sc.corpus_stream(spark, str(source), max_files_per_trigger=1)
    sc.run_to_end(sc.start_trigram_counts(stream, table, checkpoint))
    all_rows = [r for b in batches for r in b]
    want = count_ngrams(accepted_records(spark.createDataFrame(all_rows, NGRAM_LINES)))
    assert sorted(sc.current_counts(spark, table).collect()) == sorted(want.collect())


def test_stream_corpus_size(spark, scratch_dir):
    rows = worked_lines()
    source = scratch_dir / "source"
    source.mkdir()
    _write_batches(spark, str(source), [rows[:10], rows[5:]])
    stream = sc.corpus_stream(spark, str(source), max_files_per_trigger=1)
    table = str(scratch_dir / "size")
    sc.run_to_end(sc.start_corpus_size(stream, table, str(scratch_dir / "cp")))
    assert sc.current_corpus_size(spark, table).collect()[0].n_total == 16


def test_records_are_stored_once_whatever_happens(spark, scratch_dir):
    """Batches with copies, repeated batches, and a stop before a part was noted as finished."""
    rows = [*worked_lines(), (9, 1, None), (9, 2, "\t\t"), (9, 3, "any text")]
    store = RecordStore(spark, str(scratch_dir / "store"), {"size": lambda new: new.groupBy().count()})
    batches = [rows[:8] * 2, rows[4:12], rows[3:12], rows[10:] + rows[:2]]
    arrived = set()
    for batch in batches:
        data = spark.createDataFrame(batch, "file_id long, row_key long, line string")
        store.write(data, "records", f"stopped-{id(batch)}-{len(arrived)}")  # as a run leaves it that stops before the part is finished
        store.add(data)
        arrived |= set(batch)
        assert sorted(map(tuple, store.records().collect()), key=repr) == sorted(arrived, key=repr)
    assert store.read("size", "count bigint").agg({"count": "sum"}).first()[0] == len(rows)


def _manifest(spark, landed):
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(f, f"store://x/{f}", "c", i, None, None, t0, t0 + dt.timedelta(hours=h)) for i, (f, h) in enumerate(landed)],
        NGRAM_FILES,
    )


def _three_files():
    rows = worked_lines()
    return [(1, k, line) for _, k, line in rows[:8]] + [(2, k, line) for _, k, line in rows[8:]] + [
        (3, 1, heb("a c a") + "\t1"),
        (3, 2, heb("a c a") + "\t1"),
    ]


def test_counts_store_merges_each_file_once(spark, scratch_dir):
    rows = _three_files()
    raw = spark.createDataFrame(rows, NGRAM_LINES)
    # File 3 is missing from the manifest: it is merged last.
    manifest = _manifest(spark, [(2, 1), (1, 5)])
    store = CountsStore(spark, str(scratch_dir / "store"))
    store.merge(raw, manifest, files_per_commit=1)
    order = [r.file_id for r in store.merged_files().orderBy("commit_seq").collect()]
    assert order == [2, 1, 3]
    again = store.merge(raw, manifest)
    want = count_ngrams(accepted_records(raw))
    assert sorted(again.collect()) == sorted(want.collect())


def test_refreshes_end_at_the_full_table(spark, scratch_dir):
    rows = _three_files()
    raw = spark.createDataFrame(rows, NGRAM_LINES)
    manifest = _manifest(spark, [(2, 1), (1, 5), (3, 9)])
    store = PredictionStore(spark, str(scratch_dir / "store"))
    t0 = dt.datetime(2026, 3, 1)
    partial = store.refresh(raw, manifest, landed_until=t0 + dt.timedelta(hours=2))
    only_two = corpus_estimation(raw.where("file_id = 2")).predictions
    assert [tuple(r) for r in partial.collect()] == [tuple(r) for r in only_two.collect()]
    final = store.refresh(raw, manifest)
    full = corpus_estimation(raw).predictions
    assert [tuple(r) for r in final.collect()] == [tuple(r) for r in full.collect()]
    assert len(store.versions()) == 2


def test_published_table_diff(spark):
    from nextword.streaming.incremental import published_table_diff

    cols = "gram string, p double, rank int"
    old = spark.createDataFrame([("a", 0.5, 1), ("b", 0.25, 2), ("c", 0.1, 1)], cols)
    new = spark.createDataFrame([("a", 0.5, 1), ("b", 0.3, 1), ("d", 0.2, 1)], cols)
    got = {r.gram: r.change for r in published_table_diff(old, new).collect()}
    assert got == {"b": "changed", "c": "removed", "d": "added"}
