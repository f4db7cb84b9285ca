"""Test decontamination against reference SQL that compares every window."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dyadlake.llm import bit_filter, decontamination, queries
from dyadlake.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    random_text,
    duckdb_rows,
    table,
    words,
    write_tables,
)
from tests.support import assert_same_rows, column, records

SYMBOLS = st.lists(st.integers(1, 3), max_size=25)


def assert_matches_sql(spark, data_dir):
    expected = duckdb_rows(data_dir, queries.get_reference_sql("benchmark_overlap"))
    assert {row["contaminated"] for row in expected} == {True, False}
    assert_same_rows(records(queries.benchmark_overlap(spark, data_dir)), expected)


@settings(max_examples=300, deadline=None)
@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=12), SYMBOLS)
def test_window_fingerprint_is_independent_of_context(prefix, window, suffix):
    _, (fingerprint,) = winnow(np.array(window, np.uint64), len(window))
    starts, fingerprints = winnow(
        np.array(prefix + window + suffix, np.uint64), len(window)
    )
    assert fingerprints[starts.searchsorted(len(prefix), "right") - 1] == fingerprint


def test_phrase_shared_by_many_items_does_not_fan_out_join(spark):
    phrase = random_text(10, "stem")
    benchmark_df = make_documents_df(
        spark, [(n, f"{phrase} item{n}") for n in range(300)], "item_id"
    )
    docs_df = make_documents_df(
        spark, [(n, f"doc{n} {phrase} doc{n}") for n in range(300)]
    )
    _, hits_df = decontamination._find_overlaps(docs_df, benchmark_df, window=10)
    assert [row["item_ids"] for row in records(hits_df)] == [list(range(300))] * 300


def test_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(spark, medium_dir)


def test_matches_sql_on_repetitive_texts_with_saturated_bloom_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    rng = random.Random(3)

    def make_text(count):
        return "".join(rng.choice(["a ", "A-", "É\n", "É, "]) for _ in range(count))

    docs = [(n, make_text(rng.randint(0, 40))) for n in range(150)]
    docs += [(None, "a " * 300), (None, None), *docs[:9]]
    items = [(n * 3, make_text(count)) for n, count in enumerate([7, 9, 10, 11, 25, 0])]
    items += [(3, "a " * 30), (None, make_text(8)), (99, None)]
    data_dir = write_tables(
        tmp_path, documents=table(docs), benchmark=table(items, "item_id")
    )
    assert_matches_sql(spark, data_dir)


def test_match_requires_ten_consecutive_words(spark):
    item_words = words(30, "item")
    docs = [(n, " ".join(["zz", *item_words[5 : 5 + n], "zz"])) for n in (9, 10, 12)]
    benchmark_df = make_documents_df(spark, [(1, " ".join(item_words))], "item_id")
    hits = column(
        find_contamination(make_documents_df(spark, docs), benchmark_df),
        "hit_words",
        "doc_id",
    )
    assert hits == [[], list(range(1, 11)), list(range(1, 13))]


def test_edge_case_rows_are_flagged_independently_by_text(spark):
    suffix = " ".join(words(45_000, "long")[-10:])
    benchmark_df = make_documents_df(
        spark, [(1, random_text(10, "shared")), (2, suffix)], "item_id"
    )
    rows = records(find_contamination(make_edge_case_df(spark), benchmark_df), "doc_id")
    assert_input_preserved(rows, ["n_words", "hit_words", "item_ids", "contaminated"])
    contaminated = [
        (row["doc_id"], row["item_ids"]) for row in rows if row["contaminated"]
    ]
    assert contaminated == [(None, [1]), (5, [1]), (5, [1]), (8, [2])]
    assert (
        drop_contaminated(make_edge_case_df(spark), benchmark_df).count()
        == len(rows) - 4
    )


def test_handles_empty_documents_or_benchmark(spark):
    non_empty, empty = [(1, "a b")], []
    for docs, items, expected in [(non_empty, empty, [False]), (empty, non_empty, [])]:
        result_df = find_contamination(
            make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
        )
        assert column(result_df, "contaminated") == expected
