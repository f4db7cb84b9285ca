"""Test streaming exact deduplication: correctness, restart recovery and hash collisions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dyadlake.llm import exact_dedup, queries
from dyadlake.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    duckdb_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows, column, records, corrupt_files

SQL = queries.get_reference_sql("exact_duplicate_groups")


def test_matches_sql_on_sample_data(spark, medium_dir):
    actual = records(queries.exact_duplicate_groups(spark, medium_dir))
    assert_same_rows(actual, duckdb_rows(medium_dir, SQL))


def test_only_ascii_whitespace_is_normalized(spark, tmp_path):
    texts = ["a b", "a\tb", "a \r\n\x0b\x0c b", "a b ", "a b", "a\x1fb", "A b", "ab"]
    data_dir = write_tables(
        tmp_path, documents=table([*enumerate(texts, 20), *edge_case_rows()])
    )
    assert_same_rows(
        records(queries.exact_duplicate_groups(spark, data_dir)),
        duckdb_rows(data_dir, SQL),
    )


def test_edge_case_rows_preserve_columns_and_keep_one_row_per_group(spark):
    rows = records(find_exact_duplicates(make_edge_case_df(spark)), "doc_id")
    assert_input_preserved(rows, ["keep_id", "group_size", "kept", "digest"])
    dropped = [
        (r["doc_id"], r["keep_id"], r["group_size"]) for r in rows if not r["kept"]
    ]
    assert dropped == [(None, 1, 3), (2, 1, 3), (5, 5, 2)]


def test_state_is_restored_from_checkpoint_after_restart(spark, tmp_path):
    ExactDeduplicator(spark, str(tmp_path)).add(
        make_documents_df(spark, [(5, "old"), (6, "other")])
    )
    restarted = ExactDeduplicator(spark, str(tmp_path))
    restarted.add(make_documents_df(spark, [(1, "other"), (7, "old"), (8, "new")]))
    restarted.catch_up()
    assert column(restarted.decisions(), "keep_id", "doc_id") == [1, 5, 1, 5, 8]
    assert list(tmp_path.glob("checkpoint/state/**/*.zip"))


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path), lambda text: F.length(text).cast("string")
    )
    deduplicator.add(
        make_documents_df(spark, list(enumerate(["aa", "bb", "aa", "bb", "cc", "d"])))
    )
    rows = records(deduplicator.decisions(), "doc_id")
    assert [row["keep_id"] for row in rows] == [0, 1, 0, 1, 4, 5]
    assert [row["group_size"] for row in rows] == [2, 2, 2, 2, 1, 1]
    assert column(deduplicator.kept(), "text", "doc_id") == ["aa", "bb", "cc", "d"]


def test_multiple_batches_with_hash_collisions_match_grouping_by_text(spark, tmp_path):
    rng = random.Random(1)
    texts = ("".join(rng.choices("ab", k=rng.randrange(6))) for _ in range(90))
    rows = list(zip(rng.sample(range(90), 90), texts))
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path), lambda text: F.substring(text, 1, 3)
    )
    for batch in (rows[:10], [], rows[10:50], rows[50:]):
        deduplicator.add(make_documents_df(spark, batch))
    group_sizes = Counter(text for _, text in rows)
    keep_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = [
        (n, keep_ids[text], group_sizes[text], n == keep_ids[text])
        for n, text in sorted(rows)
    ]
    result_df = deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_hash_match_is_verified_once_and_reads_only_first_occurrence_file(
    spark, tmp_path
):
    deduplicator = ExactDeduplicator(spark, str(tmp_path))
    deduplicator.add(make_documents_df(spark, [(5, "old")]))
    deduplicator.add(make_documents_df(spark, [(6, "old"), (7, "twice"), (8, "twice")]))
    verified_files = {
        path: path.read_bytes() for path in tmp_path.glob("content/delivery=2/part-*")
    }
    corrupt_files(verified_files)
    deduplicator.add(make_documents_df(spark, [(1, "old")]))
    for path, content in verified_files.items():
        path.write_bytes(content)
    assert column(deduplicator.decisions(), "keep_id", "doc_id") == [1, 1, 1, 7, 7]


def test_interrupted_verification_loses_no_hash_matches(spark, tmp_path, monkeypatch):
    def raise_interrupted(hits_df):
        raise InterruptedError

    deduplicator = ExactDeduplicator(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exact_dedup, "_compare", raise_interrupted)
        deduplicator.add(make_documents_df(spark, [(2, "a"), (3, "a"), (4, "b")]))
    deduplicator.add(make_documents_df(spark, [(1, "b")]))
    assert column(deduplicator.decisions(), "keep_id", "doc_id") == [1, 2, 2, 1]


def test_empty_input_returns_no_rows(spark):
    assert records(drop_exact_duplicates(make_documents_df(spark, []))) == []
