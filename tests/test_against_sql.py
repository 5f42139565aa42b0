"""Every job with expected-result SQL returns the same rows as DuckDB on the small tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from nextword import jobs
from nextword.expected_sql import BY_QUERY

TABLES = ["ngram_lines", "ngram_files", "stage_lines", "alphabets", "documents"]
ORDERED = {"sort_predictions", "full_job_predictions", "restart_full_job", "incremental_predictions_refresh", "finish_saved_runs"}


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float) and math.isnan(v):
                vals.append("NaN")
            elif hasattr(v, "isoformat"):
                vals.append(v.isoformat())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_expected_sql(spark, data_dir, duck, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    got = df.collect()
    rel = duck.sql(BY_QUERY[name])
    want = rel.fetchall()
    assert df.columns == rel.columns
    g, w = _norm(got), _norm(want)
    if name in ORDERED:
        assert g == w
    else:
        assert sorted(g, key=repr) == sorted(w, key=repr)
