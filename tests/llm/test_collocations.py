"""Test the HAT-trie against `Counter` and collocations against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dyadlake.llm import collocations
from dyadlake.llm.bit_filter import BlockedBloomFilter
from dyadlake.llm.collocations import MemoryLimits, count_phrases, find_collocations
from dyadlake.llm.hat_trie import (
    HashContainer,
    Counts,
    TrieNode,
    count_in_runs,
    merge_runs,
)
from dyadlake.llm.queries import top_collocations
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, records

TINY_LIMITS = MemoryLimits(trie_entries=50, partition_words=200, id_bits=6)


def make_documents_df(spark, rows):
    langs, texts = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    return spark.createDataFrame(pa.table({"lang": langs, "text": texts}))


def random_texts(seed, n_texts=90):
    """Generate (language, text) pairs from a small vocabulary and every separator type."""
    rng = random.Random(seed)
    words = ["a", "A", "É", "é", "世界", "\U0001f98a", "～", "it's", "\x00", "x\xa0y"]
    words += ["new York", "ad hoc basis", "on and on and on", *corpus.words(25, seed)]
    separators = [" "] * 40 + list("\t.,;:!?\n\v\f\r") + ["  ", " . "]

    def make_text():
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(150))

    return [
        (rng.choice(["en", "de", "", "und", None]), make_text()) for _ in range(n_texts)
    ]


def skewed_ids(width, count, seed):
    ranks = np.random.default_rng(seed).zipf(1.3, (width, count)) % 500
    return np.where(
        ranks == 1, np.uint64(2**64 - 1), (ranks - 2).astype(np.uint64) << np.uint64(8)
    )


def as_pairs(run):
    return list(zip(map(tuple, run.ids.T.tolist()), run.counts.tolist()))


@pytest.mark.parametrize("width", [1, 2, 3])
@pytest.mark.parametrize(
    ("max_entries", "burst_entries"), [(10**6, 10**6), (10**6, 16), (200, 16)]
)
def test_runs_are_sorted_and_merge_to_exact_counts(width, max_entries, burst_entries):
    batches = [skewed_ids(width, count, count) for count in (900, 0, 1, 1500, 700)]
    runs = list(count_in_runs(batches, width, max_entries, burst_entries))
    assert (len(runs) > 1) == (max_entries == 200)
    assert all(as_pairs(run) == sorted(dict(as_pairs(run)).items()) for run in runs)
    expected = Counter(tuple(ids) for batch in batches for ids in batch.T.tolist())
    assert as_pairs(merge_runs(runs)) == sorted(expected.items())


def test_full_containers_burst_and_frequent_words_get_trie_nodes():
    root = TrieNode(3, burst_entries=32)
    for seed in range(5):
        root.add(Counts(skewed_ids(3, 2000, seed), np.ones(2000, np.int64)))

    def walk_containers(node, depth):
        for child in node.children:
            is_leaf = isinstance(child, HashContainer)
            yield from (
                [(depth, child.size)] if is_leaf else walk_containers(child, depth + 1)
            )

    depths, sizes = zip(*walk_containers(root, 0))
    assert set(depths) == {0, 1, 2}
    assert max(sizes) <= 33
    size_before, spilled = root.size, root.spill(100)
    assert 0 < root.size == size_before - len(spilled.counts) <= 100


def test_only_skewed_prefixes_are_split_across_partitions(spark):
    ids = np.array([[2] * 4000 + [4] * 100, range(0, 8200, 2)], np.uint64)
    partitions = collocations._prefix_partitions(
        ids, BlockedBloomFilter(spark.range(2, 3)), 20
    )
    assert np.bincount(partitions[:4000]).max() < 300
    assert len(set(partitions[4000:])) == 1


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = [(row["lang"], row["text"]) for row in corpus.read_sample_rows(medium_dir)]
    expected = brute_force.collocations(rows)
    assert len(expected) > 100
    assert_same_rows(records(top_collocations(spark, medium_dir)), expected)


def test_counts_are_exact_with_spills_and_id_collisions(spark):
    rows = random_texts("counts")
    expected = [
        {"lang": lang, "phrase": " ".join(words), "n_words": len(words), "f": count}
        for (lang, words), count in brute_force.phrase_counts(rows, 4).items()
        if count >= 2
    ]
    assert_same_rows(
        records(
            count_phrases(make_documents_df(spark, rows), 4, 2, TINY_LIMITS).phrases
        ),
        expected,
    )


def test_ranking_cutoffs_and_nesting_match_brute_force(spark):
    rows = (
        random_texts("ranks")
        + [("tie", f"{char} z{char}") for char in "é～\U0001f98az"] * 3
    )
    result_df = find_collocations(
        make_documents_df(spark, rows), max_words=4, min_count=3, top=120
    )
    assert_same_rows(records(result_df), brute_force.collocations(rows, 4, 3, 120))


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 2 * 10**15
    counts = [
        ("x", "p q", 2, phrase_count),
        ("x", "p", 1, left_count),
        ("x", "q", 1, right_count),
    ]
    phrases_df = spark.createDataFrame(
        counts, "lang string, phrase string, n_words int, f long"
    )
    (row,) = records(
        collocations._find_weakest_splits(phrases_df, phrases_df.where("n_words = 2"))
    )
    assert (
        row["score"]
        == 10**6 * phrase_count * phrase_count // (left_count * right_count)
        == 499_999
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    conflicting_cols = {name: F.lit(None) for name in ("lang", "data", "word", "f")}
    result_df = find_collocations(
        corpus.make_edge_case_df(spark).withColumns(conflicting_cols), min_count=2
    )
    expected = brute_force.collocations(
        [(None, text) for _, text in corpus.edge_case_rows()], 3, 2
    )
    assert {row["a"] for row in expected} == {2, 3}
    assert_same_rows(records(result_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert records(find_collocations(make_documents_df(spark, []))) == []
