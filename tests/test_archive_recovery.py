"""Tests for recovering archives with unreadable files. All corruption is synthetic."""

import json

import pyarrow.parquet as pq

from dyadlake.lake import Lake
from dyadlake.plans.storage import archive_recovery
from dyadlake.schemas import MATCH_KEYS
from tests.lakes import files
from tests.support import (
    arrow_table,
    column,
    make_manifest,
    match,
    records,
    write_tables,
)

VALID_LINE = json.dumps({"slot": "a", "round": 1, "action": "C"})
MANIFEST_PATH = "manifests/run_id={}/manifest.parquet"
CALLS_PATH = "llm_raw/run_id={}/match_id=0/decisions.jsonl"
FIRST, SECOND = (
    f"rounds/run_id={{}}/match_id={match_id}/rounds.parquet" for match_id in (0, 1)
)


def second_row_group_garbled(path):
    offset = pq.read_metadata(path).row_group(1).column(0).dictionary_page_offset
    return path.read_bytes()[:offset] + b"\xff" * 40 + path.read_bytes()[offset + 40 :]


CORRUPTION_CASES = {
    "truncated": (SECOND, lambda path: path.read_bytes()[:-100]),
    "emptied": (SECOND, lambda path: b""),
    "half-readable": (SECOND, second_row_group_garbled),
    "cut-log": (CALLS_PATH, lambda path: path.read_bytes()[: len(VALID_LINE) + 9]),
    "bad-manifest": (MANIFEST_PATH, lambda path: b"no Parquet"),
}


def write_run(bronze_dir, run_id, moves="CD" * 5):
    """Write a manifest, two matches and a call log with two valid lines and one malformed line."""
    paths = [
        bronze_dir / template.format(run_id)
        for template in (MANIFEST_PATH, FIRST, SECOND, CALLS_PATH)
    ]
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table("run_manifests", [make_manifest()]).drop_columns("run_id"), paths[0]
    )
    rounds = arrow_table("match_rounds", match(moves, moves)).drop_columns(
        ["row_seq", *MATCH_KEYS]
    )
    for path in paths[1:3]:
        pq.write_table(rounds, path, row_group_size=5)
    paths[3].write_text(f"{VALID_LINE}\n{VALID_LINE}\n{{cut\n" if moves else "")


def get_file_statuses(spark, source, root):
    rows = records(archive_recovery(spark, str(source), str(root)))
    return {
        row["path"].removeprefix("bronze/"): (row["status"], row["n_rows"])
        for row in rows
    }


def expected_file_statuses(run_id, status, row_counts=(1, 10, 10, 2)):
    templates = (MANIFEST_PATH, FIRST, SECOND, CALLS_PATH)
    return {
        template.format(run_id): (status, count)
        for template, count in zip(templates, row_counts)
    }


def test_corrupt_runs_are_held_and_fully_ingested_after_repair(spark, tmp_path):
    source = tmp_path / "archive"
    root = tmp_path / "lake"
    bronze_dir = source / "bronze"
    bronze = Lake(spark, str(root)).bronze
    write_run(bronze_dir, "sound")
    write_run(bronze_dir, "unplayed", moves="")
    (bronze_dir / "_SUCCESS").touch()
    marker = {"_SUCCESS": ("unrecognised", 0)}
    held = {}
    repaired = {}
    for run_id, (template, corrupt) in CORRUPTION_CASES.items():
        write_run(bronze_dir, run_id)
        (path := bronze_dir / template.format(run_id)).write_bytes(corrupt(path))
        held |= expected_file_statuses(run_id, "held", [0] * 4) | {
            template.format(run_id): ("unreadable", 0)
        }
        repaired |= expected_file_statuses(run_id, "stored")

    def get_valid_run_statuses(status):
        return expected_file_statuses("sound", status) | expected_file_statuses(
            "unplayed", status, [1, 0, 0, 0]
        )

    assert (
        get_file_statuses(spark, source, root)
        == marker | get_valid_run_statuses("stored") | held
    )
    assert column(bronze.read("manifests"), "run_id", "run_id") == ["sound", "unplayed"]
    assert column(bronze.read("rounds"), "run_id") == ["sound"] * 20
    unreadable_paths = column(
        bronze.read("quarantine/files").where("reason = 'unreadable'"), "path"
    )
    corrupt_paths = [
        f"bronze/{template.format(run_id)}"
        for run_id, (template, _) in CORRUPTION_CASES.items()
    ]
    assert sorted(unreadable_paths) == sorted(corrupt_paths)

    files_before = files(root)
    for run_id in CORRUPTION_CASES:
        write_run(bronze_dir, run_id)
    write_run(bronze_dir, "sound", moves="C")
    assert (
        get_file_statuses(spark, source, root)
        == marker | get_valid_run_statuses("kept") | repaired
    )
    row_seqs = column(bronze.read("rounds"), "row_seq")
    assert len(row_seqs) == len(set(row_seqs)) == 20 * (len(CORRUPTION_CASES) + 1)
    assert files(root).items() > files_before.items()


def test_archive_table_treats_null_content_as_unreadable_and_empty_list_as_valid(
    spark, tmp_path
):
    cases = {
        MANIFEST_PATH.format("a"): ({"manifest": make_manifest()}, "stored", 1),
        FIRST.format("a"): ({"rounds": [None, *match("CC", "CC")]}, "stored", 2),
        SECOND.format("a"): ({"rounds": []}, "stored", 0),
        MANIFEST_PATH.format("b"): ({"manifest": make_manifest()}, "held", 0),
        FIRST.format("b"): ({"lines": [VALID_LINE]}, "unreadable", 0),
        CALLS_PATH.format("orphan"): ({"lines": [VALID_LINE]}, "held", 0),
    }
    rows = [
        {"path": f"bronze/{path}", **content} for path, (content, *_) in cases.items()
    ]
    actual = get_file_statuses(
        spark, write_tables(tmp_path, {"archive_files": rows}), tmp_path / "lake"
    )
    assert actual == {path: case[1:] for path, case in cases.items()}
