"""Helpers for building small test lakes and inspecting their files."""

from pathlib import Path

import duckdb

from tests.support import make_input_df, make_manifest, match


def files(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def runs(spark, *run_ids, moves="CD"):
    """Build manifest and round DataFrames with one short match per run."""
    rounds = [
        row for run_id in run_ids for row in match(moves, moves[::-1], run_id=run_id)
    ]
    manifests = [make_manifest(run_id) for run_id in run_ids]
    return make_input_df(spark, "run_manifests", manifests), make_input_df(
        spark, "match_rounds", rounds
    )


def read_raw_rows(folder):
    """Read the Hive-partitioned Parquet files directly with DuckDB, as an external tool would."""
    source = f"read_parquet('{folder}/**/*.parquet', hive_types_autocast = false)"
    with duckdb.connect() as conn:
        rows = conn.sql(
            f"SELECT COLUMNS(lambda c: c NOT IN ('batch', 'shard')) FROM {source}"
        )
        return rows.to_arrow_table().to_pylist()
