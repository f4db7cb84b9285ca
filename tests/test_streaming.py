"""Streaming tables converge to exact results regardless of batching, arrival order and restarts."""

import os
import random

import pytest

from dyadlake.plans.catalog import JOBS, get_job_sql
from dyadlake.settings import MAX_BATCH_BYTES
from tests.support import (
    assert_same_rows,
    column,
    duckdb_rows,
    make_manifest,
    match,
    records,
    records_read,
    session_settings,
    run_concurrently,
    interrupt_before_write,
    write_tables,
)

FEEDS = {
    "stream_silver": ["run_manifests"],
    "stream_live_leaderboard": ["move_log"],
    "stream_forgiveness": ["move_log"],
    "stream_match_progress": ["move_log"],
    "stream_run_sessions": ["move_log"],
    "stream_fallback_monitor": ["llm_decisions"],
    "stream_reply_matching": ["move_log", "model_replies"],
}


def make_micro_batches(rows, seed):
    """Shuffle rows into two large batches and a small one that affects few groups.

    The last batch contains late-arriving rows and duplicates.
    """
    rows = random.Random(seed).sample(rows, len(rows))
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -3], rows[-3:] + rows[:2]]


@pytest.fixture(scope="module")
def after_three_deliveries(spark, odd, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("feeds")

    def run_streaming_job(session, name):
        static_tables = {table: odd[table] for table in odd.keys() - FEEDS[name]}
        data_dir = write_tables(base_dir / name, static_tables)
        for part in range(3):
            batch = {
                source: make_micro_batches(odd[source], source)[part]
                for source in FEEDS[name]
            }
            write_tables(data_dir, batch, part)
            result_df = JOBS[name](session, data_dir, root=f"{data_dir}/lake")
        return records(result_df)

    return run_concurrently(spark, run_streaming_job, FEEDS)


@pytest.mark.parametrize("name", FEEDS)
def test_matches_duckdb_after_restarts_with_shuffled_batches(
    after_three_deliveries, odd_dir, name
):
    assert_same_rows(
        after_three_deliveries[name].result(), duckdb_rows(odd_dir, get_job_sql(name))
    )


@pytest.mark.parametrize("table", ["index", "block_points", "standings"])
def test_interrupted_micro_batch_is_applied_exactly_once(spark, tmp_path, table):
    def refresh_standings():
        leaderboard_df = JOBS["stream_live_leaderboard"](
            spark, str(tmp_path), str(tmp_path / "lake")
        )
        return {row["player"]: row["points"] for row in records(leaderboard_df)}

    original_rows = match("DC", "CC", "first")
    rewritten_rows = match("C", "C", "second")
    write_tables(
        tmp_path, {"run_manifests": [make_manifest()], "move_log": rewritten_rows}
    )
    assert refresh_standings() == {"second": 3, "y": 3}

    write_tables(tmp_path, {"move_log": original_rows}, part=1)
    interrupt_before_write(table, refresh_standings)
    assert refresh_standings() == {"first": 8, "y": 3}


def test_late_arriving_round_reclassifies_next_round(spark, tmp_path):
    first_round, late_round, third_round = match("CDC", "DCC")
    event_counts = []
    for part, rows in enumerate([[first_round, third_round], [late_round]]):
        data_dir = write_tables(tmp_path, {"move_log": rows}, part)
        forgiveness_df = JOBS["stream_forgiveness"](
            spark, data_dir, str(tmp_path / "lake")
        )
        (row,) = records(forgiveness_df.where("player = 'x'"))
        event_counts.append((row["forgiveness_events"], row["retaliation_events"]))
    assert event_counts == [(1, 0), (0, 1)]


def test_backlog_is_processed_in_bounded_batches_regardless_of_file_age(
    spark, tmp_path
):
    def refresh_sessions():
        return JOBS["stream_run_sessions"](spark, str(tmp_path), str(tmp_path / "lake"))

    first_round, *backlog = match("CCC", "CCC")
    write_tables(tmp_path, {"move_log": [first_round]})
    refresh_sessions()
    for part, row in enumerate(backlog, start=1):
        write_tables(tmp_path, {"move_log": [row]}, part)
        os.utime(tmp_path / f"move_log.parquet/part-{part}.parquet", (part, part))
    with session_settings(spark, {MAX_BATCH_BYTES: 1000}):
        assert column(refresh_sessions(), "n_rows") == [3]
    assert len(list(tmp_path.glob("lake/live/sessions/journal/batch=*"))) == 3


def test_records_read_per_micro_batch_do_not_grow_with_history(spark, tmp_path):
    moves = match("CD" * 450, "DCC" * 300)
    read_counts = []
    write_tables(tmp_path, {"run_manifests": [make_manifest()]})
    for part in range(9):
        data_dir = write_tables(tmp_path, {"move_log": moves[100 * part :][:100]}, part)
        with records_read(spark) as get_read_count:
            leaderboard_df = JOBS["stream_live_leaderboard"](
                spark, data_dir, str(tmp_path / "lake")
            )
        read_counts.append(get_read_count())
    assert column(leaderboard_df, "n_moves") == [900, 900]
    # Every other micro-batch also merges summaries, which have one row per 100 rounds.
    assert read_counts[8] <= read_counts[2] + 2
    assert max(read_counts) < read_counts[2] + 100
    assert len(list(tmp_path.glob("lake/live/leaderboard/standings/batch=*"))) == 2
