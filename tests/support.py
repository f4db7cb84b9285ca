"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dyadlake.functions.game import CLASSIC_PAYOFFS
from dyadlake.plans.catalog import get_job_sql
from dyadlake.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, MAX_LISTED_RUNS
from dyadlake.sources.batches import BatchTable
from dyadlake.sources.inputs import INPUT_SCHEMAS

START = datetime(2025, 3, 10, tzinfo=UTC)

# Thresholds low enough that small tables use the plans for skewed keys and large lookups.
TIGHT_LIMITS = {MAX_GROUP_ROWS: 60, MAX_BROADCAST_ROWS: 8, MAX_LISTED_RUNS: 2}

_arrival_counter = count(1)


def make_manifest(run_id="r", **settings):
    return {
        "run_id": run_id,
        "created_at": START,
        "engine_version": 2,
        "seed": 42,
        "n_rounds": 8,
        "llm_n_rounds": 5,
        "ollama_model": "tiny:1b",
        "n_matches": 3,
        "strategies": ["x", "y"],
        "include_self_play": True,
        **CLASSIC_PAYOFFS._asdict(),
        **settings,
    }


def match(
    moves_a,
    moves_b,
    player_a="x",
    player_b="y",
    *,
    run_id="r",
    match_id=0,
    payoffs=CLASSIC_PAYOFFS,
):
    """Build the scored rows of one match from each slot's action string."""
    payoff_by_outcome = dict(zip(("CC", "DC", "CD", "DD"), payoffs))
    rows, total_a, total_b = [], 0, 0
    for round_number, (action_a, action_b) in enumerate(
        zip(moves_a, moves_b, strict=True), start=1
    ):
        payoff_a = payoff_by_outcome.get(action_a + action_b, 0)
        payoff_b = payoff_by_outcome.get(action_b + action_a, 0)
        total_a = total_a + payoff_a
        total_b = total_b + payoff_b
        seq = next(_arrival_counter)
        rows.append(
            {
                "row_seq": seq,
                "move_seq": seq,
                "run_id": run_id,
                "match_id": match_id,
                "player_a": player_a,
                "player_b": player_b,
                "round": round_number,
                "action_a": action_a,
                "action_b": action_b,
                "payoff_a": payoff_a,
                "payoff_b": payoff_b,
                "cumulative_a": total_a,
                "cumulative_b": total_b,
                "played_at": START,
            }
        )
    return rows


def rewrite_row(row, **overrides):
    """Copy a row with the next sequence number and apply any overrides."""
    seq = next(_arrival_counter)
    return {**row, "row_seq": seq, "move_seq": seq, **overrides}


def make_call(call_seq, **overrides):
    return {
        "call_seq": call_seq,
        "run_id": "r",
        "match_id": 0,
        "slot": "a",
        "round": 1,
        "model": "tiny:1b",
        "persona": "llm_kind",
        "prompt": "Your move.",
        "response_raw": "{}",
        "fallback": False,
        "latency_ms": 1.5,
        "action": "C",
        "reasoning": "why not",
        "called_at": START,
        **overrides,
    }


def arrow_table(name, rows):
    """Build an Arrow table with the named schema. Extra fields are dropped; missing ones are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def make_input_df(spark, name, rows):
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(INPUT_SCHEMAS[name])
    )


def write_tables(data_dir, tables, part=0):
    """Write one Parquet part file to each table's directory and return the data directory."""
    for name, rows in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(name, rows), path / f"part-{part}.parquet")
    return str(data_dir)


def records(df, *sort_cols):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def column(df, name, *sort_cols):
    return [row[name] for row in records(df, *sort_cols)]


def duckdb_rows(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def clean_sides(data_dir):
    """Compute clean rows in DuckDB and group them by run, match and slot, in round order."""
    sides = defaultdict(list)
    for row in sorted(
        duckdb_rows(data_dir, get_job_sql("clean_rounds")), key=lambda r: r["round"]
    ):
        sides[row["run_id"], row["match_id"], row["player_slot"]].append(row)
    return sides


def parse_strict_json_object(text):
    """Parse `text` as strict JSON, returning None if it is invalid or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row):
    return [
        repr(round(v, 6) if isinstance(v, float) and math.isfinite(v) else v)
        for v in row
    ]


def _normalize_rows(rows, columns):
    values = ([row[name] for name in columns] for row in rows)
    return sorted(
        (
            [v.astimezone(UTC) if isinstance(v, datetime) else v for v in row]
            for row in values
        ),
        key=_sort_key,
    )


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and float rounding."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    assert all(row.keys() == set(columns) for row in actual)
    for actual_row, expected_row in zip(
        _normalize_rows(actual, columns), _normalize_rows(expected, columns)
    ):
        if actual_row != expected_row:
            assert dict(zip(columns, actual_row)) == dict(
                zip(columns, map(_approx, expected_row))
            )


def interrupt_before_write(table_name, action, *args):
    """Run `action` and inject a failure just before it writes the named table."""
    original_write = BatchTable.write

    def write_or_fail(self, batch, rows):
        if re.sub("/drafts/[^/]+", "", self.path).endswith(table_name):
            raise InterruptedError("stopped on purpose")
        original_write(self, batch, rows)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        action(*args)


@contextmanager
def records_read(spark):
    """Yield a function that, after the block exits, returns how many input records it read."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def flush_and_get_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return event_log.stat().st_size

    start_offset, counts = flush_and_get_size(), []
    yield lambda: sum(map(int, counts))
    flush_and_get_size()
    with event_log.open("rb") as events:
        events.seek(start_offset)
        counts += re.findall(
            rb'"Input Metrics":{[^}]*"Records Read":(\d+)', events.read()
        )


@contextmanager
def tasks_started(spark):
    """Yield a function that, after the block exits, returns the task count of each stage."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty(60_000)
    start_offset, counts = event_log.stat().st_size, []
    yield lambda: list(map(int, counts))
    listener_bus.waitUntilEmpty(60_000)
    with event_log.open("rb") as events:
        events.seek(start_offset)
        counts += re.findall(
            rb'StageCompleted".*?"Number of Tasks":(\d+)', events.read()
        )


def corrupt_files(paths):
    for path in paths:
        path.write_text(
            "Deliberately corrupted, so that opening this file fails the test."
        )


def run_concurrently(spark, action, names, settings=None):
    """Run `action(session, name)` concurrently for all names, each in its own Spark session.

    Jobs on small tables are dominated by query planning. Returns a completed future per name.
    """

    def run(name):
        session = spark.newSession()
        with session_settings(session, settings or {}):
            return action(session, name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in names}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
