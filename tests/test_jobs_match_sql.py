"""Check that each job with a SQL definition returns the same rows as that SQL in DuckDB."""

import pytest

from dyadlake.lake import Lake
from dyadlake.plans import browsing, experiments
from dyadlake.plans.catalog import JOBS, JOBS_WITH_SQL, get_job_sql
from dyadlake.sources.inputs import read_tables
from tests.support import (
    TIGHT_LIMITS,
    assert_same_rows,
    duckdb_rows,
    records,
    run_concurrently,
    corrupt_files,
)

REPORT_MODULES = (browsing.__name__, experiments.__name__)
JOBS_WITHOUT_ROUNDS = [
    *(name for name in JOBS_WITH_SQL if JOBS[name].__module__ in REPORT_MODULES),
    "match_results",
    "gold_checks",
    "leaderboard_by_last_score",
    "best_responses",
    "fallback_outages",
]


def run_jobs(spark, data_dir, job_names=JOBS_WITH_SQL, settings=None):
    def run_job(session, name):
        return records(JOBS[name](session, data_dir))

    return run_concurrently(spark, run_job, job_names, settings)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    return run_jobs(spark, odd_dir, settings=TIGHT_LIMITS)


@pytest.fixture(scope="module")
def on_samples(spark, small_dir):
    return run_jobs(spark, small_dir)


@pytest.fixture(scope="module")
def on_a_lake(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    lake = Lake(spark, str(root))
    tables = read_tables(
        spark, odd_dir, "run_manifests", "match_rounds", "llm_decisions"
    )
    lake.bronze.ingest(*tables, require_manifest=False)
    lake.refresh()
    corrupt_files(root.glob("*/rounds/**/part-*"))
    return run_jobs(spark, str(root), JOBS_WITHOUT_ROUNDS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_hot_keys_split(on_odd_rows, odd_dir, name):
    expected = duckdb_rows(odd_dir, get_job_sql(name))
    assert expected
    assert_same_rows(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(on_samples, small_dir, name):
    assert_same_rows(
        on_samples[name].result(), duckdb_rows(small_dir, get_job_sql(name))
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_ROUNDS)
def test_job_matches_sql_on_lake_without_scanning_rounds(on_a_lake, odd_dir, name):
    assert_same_rows(on_a_lake[name].result(), duckdb_rows(odd_dir, get_job_sql(name)))
