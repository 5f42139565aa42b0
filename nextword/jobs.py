"""Ready-made jobs over a folder of tables.

Every function takes a Spark session and a folder holding the tables as
parquet (``ngram_lines``, ``ngram_files``, ``stage_lines``, ``alphabets``,
``documents``) and returns a DataFrame.  Jobs that write (text layouts, the
step jobs, stores and streams) write below the session's shared checkpoint
folder, each run into a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators import counting, sketches
from nextword.operators.filtering import filter_by_alphabets
from nextword.operators.predictions import best_next_word as _best_next_word
from nextword.operators.predictions import malformed_trigrams as _malformed_trigrams
from nextword.operators.predictions import shared_contexts as _shared_contexts
from nextword.operators.predictions import split_trigram_words as _split_trigram_words
from nextword.operators.ranking import keep_alive, kept
from nextword.plans import grouped, interpolation, job, lookup, reports, saved_runs, steps
from nextword.plans.estimation import Estimation, corpus_estimation, corpus_folds, deleted_estimation
from nextword.schemas import ALPHABETS, DOCUMENTS
from nextword.session import new_work_dir
from nextword.sources import corpus, stage
from nextword.sources.documents import documents_trigram_records as _documents_trigram_records
from nextword.sources.text_layout import layout, to_lines, write_lines
from nextword.streaming import counts as stream_counts
from nextword.streaming.incremental import CountsStore, PredictionStore
from nextword.streaming.incremental import published_table_diff as _published_table_diff
from nextword.streaming.landings import LandingStore
from nextword.streaming.landings import estimate_standard_errors as _estimate_standard_errors
from nextword.streaming.parts import RecordStore, start_store


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return corpus.read_corpus_table(spark, table_path(sf_dir, "ngram_lines"))


def _manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return corpus.read_manifest(spark, table_path(sf_dir, "ngram_files"))


def _stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage.read_stage_table(spark, table_path(sf_dir, "stage_lines"))


def _alphabets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(ALPHABETS).parquet(table_path(sf_dir, "alphabets"))


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(sf_dir, "documents"))


def _estimation(spark: SparkSession, sf_dir: str, persist: bool = True) -> Estimation:
    return corpus_estimation(_raw(spark, sf_dir), persist=persist)


# --- corpus records -------------------------------------------------------


def read_corpus_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct corpus record (file_id, row_key) with its line as stored, nulls included."""
    return corpus.read_corpus_lines(spark, table_path(sf_dir, "ngram_lines"))


def parse_ngram_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One trigram per record: the text before the first tab; null and tab-only lines give no record."""
    return corpus.parse_ngram_records(_raw(spark, sf_dir))


def filter_hebrew_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records whose trigram uses only Hebrew letters and the space."""
    return corpus.accepted_records(_raw(spark, sf_dir))


def filter_records_by_alphabet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each record under every alphabet of the alphabet table that accepts its trigram."""
    records = corpus.parse_ngram_records(_raw(spark, sf_dir))
    return filter_by_alphabets(records, _alphabets(spark, sf_dir))


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted records with their fold: alternating from fold 1 within each file, in row_key order."""
    return corpus_folds(_raw(spark, sf_dir))


def repeated_corpus_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records delivered more than once, with the number of rows each occupies."""
    return corpus.repeated_corpus_rows(_raw(spark, sf_dir))


# --- counts and statistics --------------------------------------------------


def trigram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted records per trigram over the whole corpus."""
    return counting.count_ngrams(corpus.accepted_records(_raw(spark, sf_dir)))


def corpus_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """N, the number of accepted records."""
    return counting.corpus_size(corpus.accepted_records(_raw(spark, sf_dir)))


def count_by_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per trigram in each fold (no row for zero)."""
    return _estimation(spark, sf_dir, persist=False).fold_counts


def join_fold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-fold counts with each trigram's whole-corpus count beside them."""
    return _estimation(spark, sf_dir, persist=False).joined


def held_out_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For trigrams seen k times in a fold, their records in the other fold."""
    return _estimation(spark, sf_dir, persist=False).t_stats


def count_of_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many distinct trigrams occur exactly k times in each fold."""
    return _estimation(spark, sf_dir, persist=False).n_stats


def merge_fold_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both folds' held-out totals and counts of counts for each k in one row."""
    return _estimation(spark, sf_dir, persist=False).fold_stats


def estimate_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The deleted-estimation probability of each count k."""
    return _estimation(spark, sf_dir, persist=False).estimates


def attach_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trigram with the estimate of its whole-corpus count, 0.0 when there is none."""
    return _estimation(spark, sf_dir).scored


# --- the prediction table -------------------------------------------------------


def split_trigram_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each trigram of at least three words with its words and context."""
    return _split_trigram_words(trigram_counts(spark, sf_dir))


def malformed_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted trigrams of fewer than three words, which cannot enter the table."""
    return _malformed_trigrams(trigram_counts(spark, sf_dir))


def sort_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prediction table in global order, with each trigram's rank in its context."""
    return _estimation(spark, sf_dir).predictions


def best_next_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The likeliest third word of each context."""
    return _best_next_word(_estimation(spark, sf_dir).scored.select("gram", "p"))


def shared_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contexts that different leading word pairs run together into."""
    return _shared_contexts(split_trigram_words(spark, sf_dir))


def counts_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted records per trigram and year of the corpus line; null where the line has no valid year."""
    return counting.counts_by_year(_raw(spark, sf_dir))


def held_out_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per fold, the log-likelihood of its records under estimates from the other fold alone."""
    return reports.held_out_likelihood(corpus_folds(_raw(spark, sf_dir)))


def unestimated_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trigrams that get 0.0 because no estimate exists for their count."""
    return _estimation(spark, sf_dir).unestimated


def corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of sizes for monitoring a corpus build."""
    raw = _raw(spark, sf_dir)
    return reports.corpus_profile(spark, raw, corpus_estimation(raw))


def estimate_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The identities a correct run satisfies, checked in one row."""
    raw = _raw(spark, sf_dir)
    folded = corpus_folds(raw)
    return reports.estimate_consistency_check(spark, corpus.accepted_records(raw), folded, deleted_estimation(folded))


def count_class_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per whole-corpus count, the probability given beside the relative frequency r/N."""
    return reports.count_class_calibration(_estimation(spark, sf_dir))


def context_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per context, its continuations and the share of its records taken by the best one."""
    return reports.context_fanout(_estimation(spark, sf_dir))


def fold_balance_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file, how the alternating split divided its accepted records."""
    return reports.fold_balance_by_file(corpus_folds(_raw(spark, sf_dir)))


def filter_report_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file, an account of every row read: copies, empty lines, accepted, rejected."""
    return reports.filter_report_by_file(_raw(spark, sf_dir))


def corpus_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each manifest entry against the records actually present."""
    return reports.corpus_file_validation(_raw(spark, sf_dir), _manifest(spark, sf_dir))


def arrival_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file, its landing delay and whether a later-written file landed earlier."""
    return reports.arrival_order_report(_manifest(spark, sf_dir))


def approx_distinct_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quick HLL estimate of the number of distinct accepted trigrams."""
    return sketches.approx_distinct_trigrams(corpus.accepted_copies(_raw(spark, sf_dir)))


def approx_frequent_trigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trigrams holding at least one record in a thousand, from bounded-memory summaries."""
    return sketches.approx_frequent_trigrams(corpus.accepted_records(_raw(spark, sf_dir)))


# --- saved step text ----------------------------------------------------------


def read_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved counts text of earlier runs as typed rows."""
    return stage.read_stage(_stage(spark, sf_dir), "counts")


def read_stage_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved N of each earlier run."""
    return stage.read_stage(_stage(spark, sf_dir), "total")


def read_stage_fold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved per-fold counts, the trigram split from its fold at the last hyphen."""
    return stage.read_stage(_stage(spark, sf_dir), "fold_counts")


def read_stage_joined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved joined rows of trigram, total, fold and fold count."""
    return stage.read_stage(_stage(spark, sf_dir), "joined")


def read_stage_t_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved held-out totals by fold and per-fold count."""
    return stage.read_stage(_stage(spark, sf_dir), "t_stats")


def read_stage_n_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved counts of counts by fold and per-fold count."""
    return stage.read_stage(_stage(spark, sf_dir), "n_stats")


def read_stage_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved estimates per count."""
    return stage.read_stage(_stage(spark, sf_dir), "estimates")


def read_stage_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved scored trigrams; both printed forms of zero read as 0.0."""
    return stage.read_stage(_stage(spark, sf_dir), "scored")


def stage_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every saved line the readers skip or reject, with the reason."""
    return stage.stage_line_quarantine(_stage(spark, sf_dir))


def resume_point_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per earlier run, the last step that left output and the step a restart runs next."""
    return stage.resume_point_by_run(_stage(spark, sf_dir))


def saved_stage_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per earlier run, whether its saved counts, fold counts and N agree."""
    return stage.saved_stage_consistency(_stage(spark, sf_dir))


def _written(df: DataFrame, relation: str, spark: SparkSession, name: str) -> DataFrame:
    """Write a relation of many runs as text, one folder for each run, and return its rows, computed once."""
    rows = kept(df)
    rows.select("run_id", layout(relation).alias("line")).write.partitionBy("run_id").text(new_work_dir(spark, name))
    keep_alive(rows, rows)
    return rows


def step_join_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 3 from saved text: each saved fold count with its run's saved total; writes joined text."""
    return _written(steps.step_join_totals(_stage(spark, sf_dir)), "joined", spark, "joined")


def step_held_out_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 4 from saved joined text: held-out totals per run; writes t_stats text."""
    return _written(steps.step_held_out_totals(_stage(spark, sf_dir)), "t_stats", spark, "t_stats")


def step_count_of_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 5 from saved fold counts: counts of counts per run; writes n_stats text."""
    return _written(steps.step_count_of_counts(_stage(spark, sf_dir)), "n_stats", spark, "n_stats")


def step_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 6 from saved statistics and N: estimates per run; writes estimates text."""
    return _written(steps.step_estimates(_stage(spark, sf_dir)), "estimates", spark, "estimates")


def step_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 7 from saved counts and estimates: a probability per saved trigram; writes scored text."""
    return _written(steps.step_scored(_stage(spark, sf_dir)), "scored", spark, "scored")


def step_sorted_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 8 from saved scored text: each run's table in order; writes it and sets short trigrams aside."""
    stage_lines = _stage(spark, sf_dir)
    out = new_work_dir(spark, "sorted")
    write_lines(to_lines(steps.short_scored_lines(stage_lines), "scored"), f"{out}/set_aside")
    ordered = steps.step_sorted_predictions(stage_lines)
    write_lines(to_lines(ordered, "predictions"), f"{out}/predictions")
    return ordered


def finish_saved_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every saved run finished from the text of its first two steps, folder by folder."""
    out = new_work_dir(spark, "saved-runs")
    saved_runs.lay_out_runs(_stage(spark, sf_dir), *(f"{out}/{r}" for r in ("counts", "total", "fold_counts")))
    return saved_runs.finish_runs(spark, out)


# --- text layouts ---------------------------------------------------------------


def write_counts_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts in their text layout, written as part files."""
    lines = kept(to_lines(trigram_counts(spark, sf_dir), "counts"))
    keep_alive(lines, lines)
    write_lines(lines, new_work_dir(spark, "counts-text"))
    return lines


def write_fold_counts_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-fold counts in their text layout, written as part files."""
    lines = kept(to_lines(count_by_fold(spark, sf_dir), "fold_counts"))
    keep_alive(lines, lines)
    write_lines(lines, new_work_dir(spark, "fold-counts-text"))
    return lines


def write_predictions_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prediction table as numbered text lines in global order, written as part files."""
    from nextword.operators.predictions import sort_predictions as _sort

    est = _estimation(spark, sf_dir)
    ordered = _sort(est.scored.select("gram", "p"), position_col="seq")
    lines = ordered.select("seq", layout("predictions").alias("line"))
    write_lines(lines, new_work_dir(spark, "predictions-text"))
    return lines


# --- whole jobs ---------------------------------------------------------------


def full_job_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job into a new folder: every step's text, N and the ordered table."""
    return job.full_job_predictions(spark, table_path(sf_dir, "ngram_lines"), new_work_dir(spark, "job"))


def restart_full_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job stopped after step 4 and resumed: finished steps are kept."""
    out = new_work_dir(spark, "job")
    corpus_path = table_path(sf_dir, "ngram_lines")
    # A first run that stops after the held-out totals, then the restart.
    job.run_job(spark, corpus_path, out, stop_after=4)
    return job.restart_full_job(spark, corpus_path, out)


def step_counts_and_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 1 alone: counts text and N as a bare integer."""
    return job.step_counts_and_total(spark, table_path(sf_dir, "ngram_lines"), new_work_dir(spark, "step1"))


def step_fold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step 2 alone: per-fold counts text."""
    return job.step_fold_counts(spark, table_path(sf_dir, "ngram_lines"), new_work_dir(spark, "step2"))


def predictions_by_alphabet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One prediction table per alphabet of the alphabet table, from one scan."""
    est = grouped.predictions_by_alphabet(_raw(spark, sf_dir), _alphabets(spark, sf_dir))
    return grouped.predictions_with_alphabet(est)


def documents_trigram_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prose documents as trigram records, one per run of three tokens."""
    return _documents_trigram_records(_documents(spark, sf_dir))


def documents_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prediction table of the documents, with Latin letters as the alphabet."""
    return grouped.documents_estimation(_documents(spark, sf_dir)).predictions


def documents_predictions_by_lang(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One documents prediction table per language."""
    return grouped.predictions_with_lang(grouped.documents_estimation_by_lang(_documents(spark, sf_dir)))


def documents_next_word_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the likeliest next word is right on the half of the prose that the table was not built from."""
    return reports.next_word_accuracy(_documents(spark, sf_dir))


def interpolated_next_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Next words of the documents by mixed trigram, word-pair and single-word shares."""
    return interpolation.interpolated_predictions(grouped.documents_estimation(_documents(spark, sf_dir)).grams)


def suggest_next_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to three next words for every chat message, looked up in the published table of the documents."""
    published = new_work_dir(spark, "published")
    lookup.publish_predictions(documents_predictions(spark, sf_dir), published)
    messages = spark.read.parquet(table_path(sf_dir, "conversations")).select("conv_id", "turn", "text")
    requests = lookup.last_two_words(messages).drop("text")
    found = lookup.suggest_next_words(requests, spark.read.parquet(published))
    return found.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "w1", "w2", "place", "w3", "p")


# --- streams and stores ---------------------------------------------------------


def streaming_trigram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trigram counts kept by a streaming query over the corpus folder, read at the end."""
    work = new_work_dir(spark, "stream-counts")
    stream = stream_counts.corpus_table_stream(spark, table_path(sf_dir, "ngram_lines"))
    query = stream_counts.start_trigram_counts(stream, f"{work}/table", f"{work}/checkpoint")
    stream_counts.run_to_end(query)
    return stream_counts.current_counts(spark, f"{work}/table")


def streaming_corpus_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """N kept by a streaming query over the corpus folder, read at the end."""
    work = new_work_dir(spark, "stream-size")
    stream = stream_counts.corpus_table_stream(spark, table_path(sf_dir, "ngram_lines"))
    query = stream_counts.start_corpus_size(stream, f"{work}/table", f"{work}/checkpoint")
    stream_counts.run_to_end(query)
    return stream_counts.current_corpus_size(spark, f"{work}/table")


def streaming_corpus_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus records landed by a streaming query in a stored table that holds each one once."""
    work = new_work_dir(spark, "stream-store")
    store = RecordStore(spark, f"{work}/store")
    stream_counts.run_to_end(start_store(stream_counts.corpus_table_stream(spark, table_path(sf_dir, "ngram_lines")), store, f"{work}/checkpoint"))
    return store.records()


def incremental_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stored counts table that all landed files are merged into, in landing order."""
    store = CountsStore(spark, new_work_dir(spark, "counts-store"))
    return store.merge(_raw(spark, sf_dir), _manifest(spark, sf_dir))


def incremental_predictions_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prediction table refreshed after the first landing and after all files landed."""
    store = PredictionStore(spark, new_work_dir(spark, "prediction-store"))
    raw = _raw(spark, sf_dir)
    manifest = _manifest(spark, sf_dir)
    # Refresh as of the first landing, then over everything that has landed.
    first = manifest.agg(F.min("landed_at")).first()[0]
    if first is not None:
        store.refresh(raw, manifest, landed_until=first)
    return store.refresh(raw, manifest)


def published_table_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the refresh after all files landed changes against the refresh after the first landing."""
    store = PredictionStore(spark, new_work_dir(spark, "prediction-store"))
    raw = _raw(spark, sf_dir)
    manifest = _manifest(spark, sf_dir)
    first = manifest.agg(F.min("landed_at")).first()[0]
    before = store.refresh(raw, manifest, landed_until=first)
    after = store.refresh(raw, manifest)
    return _published_table_diff(before, after)


def _landings(spark: SparkSession, sf_dir: str) -> LandingStore:
    """A store that the files of the first landing time went into, and then all others."""
    store = LandingStore(spark, new_work_dir(spark, "landings"))
    raw, manifest = _raw(spark, sf_dir), _manifest(spark, sf_dir)
    first = manifest.agg(F.min("landed_at")).first()[0]
    if first is not None:
        store.land(raw, manifest, landed_until=first)
    store.land(raw, manifest)
    return store


def estimates_by_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every estimate after each landed file, from statistics that the store carries on."""
    return _landings(spark, sf_dir).estimates()


def corpus_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and estimated distinct trigrams after each landed file."""
    return _landings(spark, sf_dir).growth()


def estimate_standard_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every estimate with its standard error across corpus files."""
    return _estimate_standard_errors(corpus_folds(_raw(spark, sf_dir)))
