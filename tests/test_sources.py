"""Tests for scratch storage, run folder archives and the CLI commands that use them."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from dyadlake.cli import main
from dyadlake.lake import Lake
from dyadlake.plans.storage import import_run_folders
from dyadlake.schemas import MATCH_KEYS
from dyadlake.sources import folders
from dyadlake.sources.run_folders import read_run_folders
from dyadlake.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    releasing_tables,
    get_checkpoint_dir,
)
from tests.support import (
    arrow_table,
    column,
    make_manifest,
    match,
    records,
    corrupt_files,
    interrupt_before_write,
)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in path


def test_releasing_tables_deletes_only_tables_created_in_scope(spark):
    (outer_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    with releasing_tables(spark):
        (inner_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert [folders.exists(spark, path) for path in (outer_path, inner_path)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def make_file_path(directory, filename):
    directory.mkdir(parents=True, exist_ok=True)
    return directory / filename


def write_rounds(rows, path):
    pq.write_table(
        arrow_table("match_rounds", rows).drop_columns(["row_seq", *MATCH_KEYS]), path
    )


@pytest.fixture
def archive(spark, tmp_path):
    """Create a legacy single-match run whose first round appears three times across two files."""
    root = tmp_path / "old archive+%" / "bronze"
    manifest = arrow_table(
        "run_manifests", [make_manifest(engine_version=1, seed=None)]
    )
    manifest = manifest.drop_columns(["run_id", "llm_n_rounds", "ollama_model"])
    pq.write_table(
        manifest, make_file_path(root / "manifests/run_id=001", "manifest.parquet")
    )
    match_dir = root / "rounds/run_id=001/match_id=7"
    write_rounds(
        match("DD", "CC") + match("C", "C"),
        make_file_path(match_dir, "part-10.parquet"),
    )
    write_rounds(match("C", "C"), make_file_path(match_dir, "part-9.parquet"))
    return root.parent


def test_archive_reader_derives_ids_from_folders_and_order_from_files(spark, archive):
    moves = [("b", 2**30), ("a", 1), ("a", 1)]
    lines = [
        json.dumps({"slot": slot, "round": round_number, "action": "C"})
        for slot, round_number in moves
    ]
    log_path = make_file_path(
        archive / "bronze/llm_raw/run_id=001/match_id=7", "decisions.jsonl"
    )
    log_path.write_text("\r\n".join([*lines, "", "{cut"]) + "\n")
    manifests_df, rounds_df, calls_df, bad_lines_df, _ = read_run_folders(
        spark, str(archive)
    )
    assert [(row["run_id"], row["ollama_model"]) for row in records(manifests_df)] == [
        ("001", None)
    ]
    assert {(row["run_id"], row["match_id"]) for row in records(rounds_df)} == {
        ("001", 7)
    }
    assert column(rounds_df, "action_a", "row_seq") == ["D", "D", "C", "C"]
    assert column(calls_df.dropDuplicates(["call_seq"]), "slot", "call_seq") == [
        "b",
        "a",
        "a",
    ]
    assert column(bad_lines_df, "status", "line_seq") == ["blank", "bad_json"]


def test_import_is_idempotent_for_rows_and_quarantined_files(spark, archive, tmp_path):
    rounds_dir = archive / "bronze/rounds"
    write_rounds(
        match("D", "D"),
        make_file_path(rounds_dir / "run_id=001/match_id=7.bak", "rounds.parquet"),
    )
    write_rounds(
        match("D", "D"),
        make_file_path(rounds_dir / "run_id=lost/match_id=0", "rounds.parquet"),
    )
    corrupt_files(
        [make_file_path(rounds_dir / "run_id=lost/match_id=8", "rounds.parquet")]
    )
    paths_before = sorted(archive.rglob("*"))
    lake_root = str(tmp_path / "lake")
    interrupt_before_write(
        "quarantine/files", import_run_folders, spark, str(archive), lake_root
    )
    for _ in range(2):
        report_df = import_run_folders(spark, str(archive), lake_root)
    (row,) = records(
        report_df.select("match_id", "n_rows", "n_clean", "points_a", "points_b")
    )
    assert list(row.values()) == [7, 4, 4, 10, 0]
    quarantined_df = Lake(spark, lake_root).bronze.read("quarantine/files")
    assert column(quarantined_df, "reason", "path") == [
        "unrecognised",
        "no_manifest",
        "unreadable",
    ]
    assert sorted(archive.rglob("*")) == paths_before


def test_cli_ingests_and_queries_archive_end_to_end(spark, archive, tmp_path, capsys):
    lake_root = str(tmp_path / "lake")
    output_dir = tmp_path / "answer"
    assert main(["ingest", lake_root, str(archive), "--source", "run-folders"]) == 0
    assert main(["refresh", lake_root, "--strict"]) == 1
    assert "FAILED run_catalog.seed not_null: 1" in capsys.readouterr().out
    query = "SELECT player, total_score FROM tournament_summary WHERE rank = 1"
    assert main(["sql", lake_root, query, "--output", str(output_dir)]) == 0
    assert pq.read_table(output_dir).to_pylist() == [{"player": "x", "total_score": 10}]
    assert (
        main(["repair", lake_root, "--dry-run", "--output", str(tmp_path / "findings")])
        == 0
    )
    assert pq.read_table(tmp_path / "findings").num_rows == 0


def test_cli_lists_and_runs_jobs(spark, small_dir, capsys):
    assert main(["jobs"]) == 0
    assert (
        "tournament_summary          Each run's leaderboard." in capsys.readouterr().out
    )
    options = '{"places": 1, "condition": "true"}'
    assert main(["run", "podium", small_dir, "--options", options]) == 0
    assert "avg_score_per_round" in capsys.readouterr().out
