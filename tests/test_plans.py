"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from nextword import jobs
from nextword.operators.folds import gram_counts_by_fold
from nextword.plans.estimation import corpus_estimation
from nextword.sources.corpus import accepted_copies, read_corpus_table
from nextword.streaming.incremental import records_of


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _initial(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_needed_columns_and_pushes_the_null_filters(spark, data_dir):
    plan = _initial(jobs.trigram_counts(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<file_id:bigint,row_key:bigint,line:string>" in plan
    assert "PushedFilters: [IsNotNull(file_id), IsNotNull(row_key), IsNotNull(line)]" in plan


def test_estimates_are_broadcast_onto_the_trigrams(spark, data_dir):
    est = corpus_estimation(read_corpus_table(spark, str(data_dir / "sf0.001/ngram_lines.parquet")))
    plan = _initial(est.scored)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    est.release()


def test_fold_assignment_reads_the_corpus_once(spark, data_dir):
    plan = _executed(jobs.assign_folds(spark, str(data_dir / "sf0.001")))
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_no_python_outside_the_rank_pass(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    for name in ["trigram_counts", "estimate_probability", "best_next_word", "stage_line_quarantine", "assign_folds"]:
        plan = _initial(getattr(jobs, name)(spark, sf))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan, name
    plan = _initial(jobs.sort_predictions(spark, sf))
    # The rank pass runs once, inside the kept (cached) relation that both of
    # its readers share.
    assert "MapInArrow" in plan
    assert "MapInArrow" not in plan.split("InMemoryTableScan")[0]


def test_prediction_table_needs_one_range_shuffle(spark, data_dir):
    plan = _initial(jobs.sort_predictions(spark, str(data_dir / "sf0.001")))
    top = plan.split("InMemoryTableScan")[0]
    assert "rangepartitioning" not in top and "Exchange" not in top
    assert "rangepartitioning" in plan


def test_records_of_chosen_files_are_not_shuffled_by_file(spark, data_dir):
    raw = read_corpus_table(spark, str(data_dir / "sf0.001/ngram_lines.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        plan = _initial(records_of(raw, raw.sparkSession.createDataFrame([(1,)], "file_id long")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_copies_are_counted_after_records_are_dealt_out(spark, data_dir):
    plan = _initial(jobs.filter_report_by_file(spark, str(data_dir / "sf0.001")))
    scan = plan[plan.index("Exchange hashpartitioning(file_id", plan.index("row_key")) :]
    assert "row_key" in scan.split("\n")[0] and "HashAggregate" not in scan


def _before_records_are_dealt_out(plan: str) -> str:
    """What a finished plan does between its one scan and the first exchange."""
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    above = final[: final.index("FileScan parquet")]
    return above[above.rindex("Exchange hashpartitioning") :]


def test_fold_statistics_move_records_once_and_keep_no_table_of_them_at_the_scan(spark, data_dir):
    plan = _executed(jobs.merge_fold_stats(spark, str(data_dir / "sf0.001")))
    assert "HashAggregate" not in _before_records_are_dealt_out(plan)
    assert "ReusedExchange" in plan.split("== Initial Plan ==")[0]


def test_counts_of_landed_files_keep_no_table_of_records_at_the_scan(spark, data_dir):
    raw = read_corpus_table(spark, str(data_dir / "sf0.001/ngram_lines.parquet"))
    files = spark.range(4_100_000_000_000, 4_100_000_000_004).toDF("file_id")
    plan = _executed(gram_counts_by_fold(accepted_copies(records_of(raw, files)), keep=["file_id"]))
    assert "HashAggregate" not in _before_records_are_dealt_out(plan)
