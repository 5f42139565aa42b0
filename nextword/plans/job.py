"""The eight-step job: corpus in, every step's relation and the ordered prediction table out.

Output layout below ``out_dir``::

    counts/  total/  fold_counts/  joined/  t_stats/  n_stats/
    estimates/  scored/  predictions/  malformed/  _steps/

Every relation is headerless tab-separated text in its layout (see
``nextword.schemas``); ``total`` is one bare integer and ``predictions`` is
written in the table's global order.  Trigrams of fewer than three words
count in N and every statistic but cannot enter the prediction table; they
are set aside in ``malformed`` (``gram⇥r``).

A step is finished when its marker ``_steps/step-<k>`` exists; the marker
names the folders holding the step's output.  ``resume=True`` skips finished
steps and reads their saved output instead.  A step whose output folder
exists without a marker (a stop while writing) is written again into a new
``<relation>.attempt-<n>`` folder, so no output is ever overwritten or
deleted.

In a fresh run the statistics are all derived from one per-trigram table of
fold counts (see ``plans.estimation``), so the corpus is scanned once.  After
a restart, later steps are computed from the saved text of earlier ones with
the step operators.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.counting import count_ngrams, join_fold_counts
from nextword.operators.estimation import (
    attach_probability,
    count_of_counts,
    estimate_probability,
    held_out_totals,
    merge_fold_stats,
)
from nextword.operators.predictions import malformed_trigrams, sort_predictions
from nextword.operators.ranking import keep_alive, kept
from nextword.plans.estimation import Estimation, corpus_estimation
from nextword.schemas import HEBREW, STEP_RELATIONS
from nextword.session import list_dir, path_exists, read_marker, write_marker
from nextword.sources.corpus import accepted_records, read_corpus_table
from nextword.sources.sequence_files import read_ngram_corpus, sequence_corpus_counts
from nextword.sources.text_layout import read_relation, write_relation


class StepStore:
    """Where each step's output lives and which steps have finished."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def marker(self, step: int) -> str:
        return f"{self.out_dir}/_steps/step-{step}"

    def finished(self, step: int) -> dict[str, str] | None:
        """The output folders of a finished step, or None."""
        if not path_exists(self.spark, self.marker(step)):
            return None
        return json.loads(read_marker(self.spark, self.marker(step)))

    def finished_steps(self) -> list[int]:
        names = list_dir(self.spark, f"{self.out_dir}/_steps")
        return sorted(int(n.split("-")[1]) for n in names if n.startswith("step-"))

    def new_target(self, relation: str) -> str:
        """A folder for ``relation`` that does not exist yet."""
        base = f"{self.out_dir}/{relation}"
        if not path_exists(self.spark, base):
            return base
        n = 1
        while path_exists(self.spark, f"{base}.attempt-{n}"):
            n += 1
        return f"{base}.attempt-{n}"

    def check_input(self, described: str) -> None:
        """Note what the first run reads; fail if a later one is to read something else."""
        note = f"{self.out_dir}/_steps/input"
        if not path_exists(self.spark, note):
            write_marker(self.spark, note, described)
        elif read_marker(self.spark, note) != described:
            raise ValueError(f"{self.out_dir} holds a run over another input: {read_marker(self.spark, note)}")

    def mark(self, step: int, paths: dict[str, str]) -> None:
        write_marker(self.spark, self.marker(step), json.dumps(paths, sort_keys=True))


def run_job(
    spark: SparkSession,
    corpus_path: str,
    out_dir: str,
    resume: bool = False,
    alphabet: Iterable[tuple[int, int]] = HEBREW,
    stop_after: int | None = None,
    sequence_files: bool = False,
    whole_files: bool = False,
) -> DataFrame | None:
    """Run the job from the ``ngram_lines`` table at ``corpus_path`` into ``out_dir``.

    With ``sequence_files`` the corpus is a folder of SequenceFiles, and folds
    restart in every input split, or in every file with ``whole_files``.  A resumed run must name the same corpus and
    alphabet as the first one.

    Returns the prediction table (``gram, w1, w2, w3, ctx, p, rank``) in
    global order.  Without ``resume`` the job fails if ``out_dir`` exists.
    ``stop_after`` ends the run after that step, as an interruption would,
    and then returns None.
    """
    if not resume and path_exists(spark, out_dir):
        raise FileExistsError(f"output location already exists: {out_dir}")
    store = StepStore(spark, out_dir)
    alphabet = [tuple(r) for r in alphabet]
    store.check_input(json.dumps({"corpus": corpus_path, "alphabet": alphabet, "sequence_files": sequence_files, "whole_files": whole_files}))
    fresh: dict[str, DataFrame] = {}
    est: Estimation | None = None

    def estimation() -> Estimation:
        nonlocal est
        if est is None:
            if sequence_files:
                lines = read_ngram_corpus(spark, corpus_path, whole_files=whole_files)
                est = Estimation(sequence_corpus_counts(lines, alphabet))
            else:
                est = corpus_estimation(read_corpus_table(spark, corpus_path), alphabet)
        return est

    def saved(relation: str) -> DataFrame:
        if relation in fresh:
            return fresh[relation]
        for step, rels in STEP_RELATIONS.items():
            if relation in rels:
                paths = store.finished(step)
                if paths is None:
                    raise RuntimeError(f"step {step} has not finished; cannot read {relation}")
                return read_relation(spark, paths[relation], relation)
        raise KeyError(relation)

    def from_run(*relations: str) -> bool:
        return est is not None and all(r in fresh for r in relations)

    plans: dict[int, Callable[[], dict[str, DataFrame]]] = {
        1: lambda: {"counts": estimation().counts, "total": estimation().total},
        2: lambda: {"fold_counts": estimation().fold_counts},
        3: lambda: {
            "joined": estimation().joined.select("gram", "r", "fold", "r_fold")
            if from_run("counts", "fold_counts")
            else join_fold_counts(saved("fold_counts"), saved("counts"))
        },
        4: lambda: {"t_stats": estimation().t_stats if from_run("joined") else held_out_totals(saved("joined"))},
        5: lambda: {
            "n_stats": estimation().n_stats if from_run("fold_counts") else count_of_counts(saved("fold_counts"))
        },
        6: lambda: {
            "estimates": estimation().estimates
            if from_run("t_stats", "n_stats", "total")
            else estimate_probability(merge_fold_stats(saved("t_stats"), saved("n_stats")), saved("total"))
        },
        7: lambda: {
            "scored": estimation().scored.select("gram", "p")
            if from_run("counts", "estimates")
            else attach_probability(saved("counts"), saved("estimates")).select("gram", "p")
        },
    }

    def run_step(step: int) -> None:
        outputs = plans[step]()
        paths = {}
        for relation, df in outputs.items():
            target = store.new_target(relation)
            write_relation(df, relation, target)
            paths[relation] = target
        fresh.update(outputs)
        store.mark(step, paths)

    pending = [step for step in range(1, 8) if store.finished(step) is None]
    if pending == list(range(1, 8)) and stop_after is None:
        # A fresh run derives steps 1-7 from one kept per-trigram table, so
        # their writes are independent Spark jobs; running them side by side
        # overlaps their scheduling.  Each step is marked once its own output
        # is complete.
        est_now = estimation()
        fresh.update(
            {
                "counts": est_now.counts,
                "total": est_now.total,
                "fold_counts": est_now.fold_counts,
                "joined": est_now.joined,
                "t_stats": est_now.t_stats,
                "n_stats": est_now.n_stats,
                "estimates": est_now.estimates,
            }
        )
        with ThreadPoolExecutor(max_workers=4) as pool:
            for done in [pool.submit(run_step, step) for step in pending]:
                done.result()
    else:
        for step in pending:
            run_step(step)
            if stop_after is not None and step >= stop_after:
                if est is not None:
                    est.grams.unpersist()
                return None

    predictions = _predictions_of(saved("scored"))
    if store.finished(8) is None:
        target = store.new_target("predictions")
        write_relation(predictions, "predictions", target)
        aside = store.new_target("malformed")
        write_relation(malformed_trigrams(saved("counts")), "malformed", aside)
        store.mark(8, {"predictions": target, "malformed": aside})
    if est is not None:
        # Every output is written; drop the kept per-trigram table so a later
        # run over changed files at the same path cannot read it back.
        est.grams.unpersist()
    return predictions


def _predictions_of(scored: DataFrame) -> DataFrame:
    return sort_predictions(scored.select("gram", "p"))


def full_job_predictions(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """The whole job in one run; fails if ``out_dir`` exists."""
    return run_job(spark, corpus_path, out_dir, resume=False)


def restart_full_job(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """Run or resume the job in ``out_dir``: finished steps are kept and only later ones run."""
    return run_job(spark, corpus_path, out_dir, resume=True)


def step_counts_and_total(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """First step alone: writes ``counts`` and ``total`` below ``out_dir`` and returns ``gram, r``."""
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output location already exists: {out_dir}")
    counts = kept(count_ngrams(accepted_records(read_corpus_table(spark, corpus_path))))
    total = counts.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_total"))
    write_relation(counts, "counts", f"{out_dir}/counts")
    write_relation(total, "total", f"{out_dir}/total")
    keep_alive(counts, counts)
    return counts


def step_fold_counts(spark: SparkSession, corpus_path: str, out_dir: str) -> DataFrame:
    """Second step alone: writes ``fold_counts`` below ``out_dir`` and returns ``gram, fold, r_fold``."""
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output location already exists: {out_dir}")
    est = corpus_estimation(read_corpus_table(spark, corpus_path))
    write_relation(est.fold_counts, "fold_counts", f"{out_dir}/fold_counts")
    return est.fold_counts
