"""Test BWT merging against sorted suffixes, and removed spans against brute-force window counts."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dyadlake.llm import bwt, queries
from dyadlake.llm.substring_dedup import split_into_pieces, remove_repeated_substrings
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, records

STRING = st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes)
STRINGS = st.lists(STRING, min_size=1, max_size=5)


def sorted_suffixes(strings):
    """Return sorted (suffix, preceding symbol) pairs, breaking ties by string index."""
    rows = [
        (string[offset:], index, string[offset - 1] + 1 if offset else bwt.END_SYMBOL)
        for index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    ]
    return [(suffix, symbol) for suffix, _, symbol in sorted(rows)]


@settings(max_examples=300, deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merged_bwt_equals_bwt_of_all_strings(shards):
    symbols = [bwt.transform(strings).symbols for strings in shards]
    merged = np.concatenate(symbols)[bwt.merge_transforms(symbols, depth=31).rows]
    assert merged.tolist() == [symbol for _, symbol in sorted_suffixes(sum(shards, []))]


@settings(max_examples=300, deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 13))
def test_merge_bounds_common_prefix_lengths_up_to_depth(shards, depth):
    suffixes = [suffix[:depth] for suffix, _ in sorted_suffixes(sum(shards, []))]
    exact_lcp = np.array(
        [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    )
    lcp = bwt.merge_transforms(
        [bwt.transform(strings).symbols for strings in shards], depth
    ).common
    assert ((lcp == depth) == (exact_lcp == depth)).all()
    assert ((lcp <= exact_lcp) & (exact_lcp <= 2 * lcp)).all()


def test_typical_text_splits_into_few_pieces_covering_every_window():
    data = random_text(100_000, "pieces").encode()
    _, _, offsets, n_windows, _ = split_into_pieces(data, length=200, gram=33)
    assert offsets.tolist() == [0, *np.cumsum(n_windows)[:-1]]
    assert n_windows.sum() == len(data) - 199
    assert n_windows.mean() > 60


def assert_repeats_removed(result_df, length):
    rows = records(result_df)
    strings = [(row["text"] or "").encode() for row in rows]
    for row, string, spans in zip(rows, strings, find_repeated_spans(strings, length)):
        assert [(span["start"], span["stop"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == remove_spans(string, spans)
    return rows


@pytest.mark.parametrize(
    ("length", "max_anchor_pieces"), [(1, 4096), (13, 4096), (50, 2)]
)
def test_removes_exactly_the_repeated_spans(spark, length, max_anchor_pieces):
    rng = random.Random(length)
    passages = ["ab" * 14, "é" * 26, *(random_text(n, n) for n in (2, 5, 7, 8, 20))]
    texts = [
        "".join(
            rng.choice([*passages, random_text(3, rng.random())]) for _ in range(n % 5)
        )
        for n in range(60)
    ] + ["q" * 50, "r" * 51, "stu" * 18, "vw" * 400]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert_repeats_removed(
        remove_repeated_substrings(docs_df, length, max_anchor_pieces), length
    )


def test_ignores_repeats_below_min_length_or_spanning_document_boundaries(spark):
    a = random_text(60, "a")[:200]
    b = random_text(60, "b")[:199]
    texts = [f"1{a}2", f"3{a}", f"4{b}5", f"6{b}7", "4" + b[:100], b[100:] + "5"]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert [row["kept_text"] for row in records(result_df, "doc_id")] == [
        "12",
        "3",
        *texts[2:],
    ]


def test_sample_report_matches_brute_force(spark, small_dir):
    docs = read_sample_rows(small_dir)
    strings = [row["text"].encode() for row in docs]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(string),
            "n_removed": sum(stop - start for start, stop in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remove_spans(string, spans)).hexdigest(),
        }
        for row, string, spans in zip(docs, strings, find_repeated_spans(strings, 200))
    ]
    assert_same_rows(records(queries.repeated_substrings(spark, small_dir)), expected)


def test_each_edge_case_row_counts_as_an_occurrence(spark):
    rows = assert_repeats_removed(
        remove_repeated_substrings(make_edge_case_df(spark)), 200
    )
    assert_input_preserved(rows, ["removed_spans", "kept_bytes", "kept_text"])


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_substrings(make_documents_df(spark, []))) == []


def test_fully_removes_both_copies_of_long_duplicate_text(spark):
    text = random_text(300_000, "long")
    result_df = remove_repeated_substrings(
        make_documents_df(spark, [(1, text), (2, text)])
    )
    spans = [row["removed_spans"] for row in records(result_df.select("removed_spans"))]
    assert spans == [[{"start": 0, "stop": len(text)}]] * 2
