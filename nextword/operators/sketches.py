"""Quick, bounded-memory summaries of the accepted corpus.

* ``approx_distinct_trigrams``: an HLL sketch (Apache DataSketches, Spark's
  ``hll_sketch_agg``) with 2^16 registers: a relative standard error of about
  0.4%, so a 2% tolerance is five standard errors.  The sketch is one object
  per task and the per-task sketches merge, so the cost is one pass with
  constant memory.
* ``approx_frequent_trigrams``: Misra-Gries summaries (Misra and Gries, 1982;
  mergeable as shown by Agarwal et al., 2012).  Each partition keeps at most
  ``k`` counters in one pass; every counter underestimates its trigram by at
  most n_i / (k + 1) records of that partition, so the summed summaries
  underestimate by at most N / (k + 1).  With ``k`` chosen from the error
  budget, heavy trigrams are all reported and light ones never are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.operators.ranking import keep_alive, kept


def approx_distinct_trigrams(records: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``approx_trigrams`` (double): the estimated number of distinct trigrams.

    ``lg_config_k`` is the base-2 logarithm of the sketch's register count; the
    relative standard error is about 1.04 / sqrt(2^lg_config_k).
    """
    sketch = F.hll_sketch_agg("gram", lg_config_k)
    return records.agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_trigrams"))


def _misra_gries(k: int):
    """Per-partition Misra-Gries pass as a closure needing only pandas on executors."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for gram, c in pdf["gram"].value_counts(sort=False).items():
                counters[gram] = counters.get(gram, 0) + int(c)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and
                # drop those that reach zero; at most k survive.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {g: c - cut for g, c in counters.items() if c > cut}
        yield pd.DataFrame({"gram": [None, *counters.keys()], "c": [seen, *counters.values()]})

    return summarise


def approx_frequent_trigrams(
    records: DataFrame,
    report_share: float = 0.001,
    omit_share: float = 0.0005,
) -> DataFrame:
    """``gram, est_r`` for the trigrams holding at least ``report_share`` of the records.

    No trigram below ``omit_share`` is reported and every ``est_r`` is within
    ``omit_share`` times N of the true count.  Each partition is summarised in
    one pass with ``k`` counters; the summaries (at most ``k`` rows per
    partition, and one without a trigram for the number of records) are summed by
    trigram.
    """
    slack = (report_share - omit_share) / 2.0
    k = int(math.ceil(1.0 / slack))
    summaries = records.select("gram").mapInPandas(_misra_gries(k), "gram string, c long")
    merged = kept(summaries.groupBy("gram").agg(F.sum("c").alias("est_r")))
    n = merged.where("gram is null").agg(F.max("est_r")).scalar()
    # Counters underestimate by at most slack * N, so reporting at
    # (report_share - slack) * N keeps every heavy trigram and, since
    # report_share - slack > omit_share, no light one.
    frequent = merged.where(F.col("gram").isNotNull() & (F.col("est_r") >= F.lit(report_share - slack) * n))
    keep_alive(frequent, merged)
    return frequent
