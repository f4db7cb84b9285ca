"""Test circulant MinHash against its definition, and its components against brute force."""

import random

import numpy as np
import pytest

from dyadlake.llm import minhash
from dyadlake.llm.hashing import mix64
from dyadlake.llm.jaccard import SimilarityConfig
from dyadlake.llm.minhash import CirculantMinHash, find_near_copies
from dyadlake.llm.queries import near_copy_groups
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, records

ADDED_COLUMNS = ["n_shingles", "component_id", "kept"]


def expected_groups(rows, words=5, percent=85):
    groups = brute_force.jaccard_components(rows, words, percent)
    return [{**row, "kept": row["doc_id"] == row["component_id"]} for row in groups]


def actual_groups(spark, rows, words=5, percent=85, **options):
    result_df = find_near_copies(
        corpus.make_documents_df(spark, rows),
        SimilarityConfig(words, percent),
        **options,
    )
    return records(result_df.drop("text"))


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def test_signature_is_minimum_hash_per_circular_shift():
    hasher = CirculantMinHash(bands=3, rows=2)
    shingles = np.arange(-300, 300)
    positions = hasher.permute(
        mix64(shingles.view(np.uint64)).astype(np.uint32), 0
    ).tolist()
    shifted = (
        [(position - shift) % 2**32 for position in positions] for shift in range(1, 7)
    )
    expected = [
        hasher.permute(np.array(values, np.uint32), 1).min() for values in shifted
    ]
    assert hasher.signature(shingles).tolist() == expected


@pytest.mark.parametrize("which", [0, 1])
def test_permutations_have_no_collisions(which):
    positions = np.arange(0, 2**32, 2**12 + 1, dtype=np.uint32)
    assert len(np.unique(CirculantMinHash().permute(positions, which))) == len(
        positions
    )


@pytest.mark.parametrize(("shared", "own"), [(34, 3), (170, 15), (100, 50)])
def test_signature_and_band_collision_rates_match_independent_hashes(shared, own):
    hasher = CirculantMinHash()
    rng = np.random.default_rng(shared)
    pools = rng.integers(-(2**62), 2**62, (600, shared + 2 * own))
    pairs = [(pool[own:], pool[:-own]) for pool in pools]
    jaccard = shared / (shared + 2 * own)
    signature_match_rates = [
        np.mean(hasher.signature(a) == hasher.signature(b)) for a, b in pairs
    ]
    band_match_rates = [
        np.mean(hasher.buckets(a) == hasher.buckets(b)) for a, b in pairs
    ]
    assert np.mean(signature_match_rates) == pytest.approx(jaccard, abs=0.005)
    assert np.var(signature_match_rates) < 1.2 * jaccard * (1 - jaccard) / 192
    assert np.mean(band_match_rates) == pytest.approx(jaccard**6, abs=0.012)
    assert hasher.miss_chance(0.85) < 3e-7


def test_sample_document_groups_match_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in corpus.read_sample_rows(medium_dir)]
    expected = expected_groups(rows)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(records(near_copy_groups(spark, medium_dir)), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    word_lists = [words[:17], words[:20], words[20:36], words[20:39]]
    rows = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)
    ]
    actual = sorted(actual_groups(spark, rows, words=1), key=lambda row: row["doc_id"])
    assert [row["component_id"] for row in actual] == [0, 0, 2, 3]


@pytest.mark.parametrize("max_bucket", [1, 8, 1000])
def test_links_transitive_matches_but_not_near_misses_for_any_bucket_size(
    spark, monkeypatch, max_bucket
):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 20)
    rng = random.Random(3)
    variants = [corpus.words(150, "ancestor")]
    while len(variants) < 160:
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(1, 3), rng)
        )
    rows = list(enumerate(map(" ".join, rng.sample(variants[1:], 140))))
    expected = expected_groups(rows)
    assert 20 < sum(row["kept"] for row in expected) < 120
    assert_same_rows(actual_groups(spark, rows, max_bucket=max_bucket), expected)


@pytest.fixture
def counts(monkeypatch):
    """Record the number of distinct candidate pairs each step submits for verification."""
    pair_counts = []
    original_compare = minhash._ComponentBuilder.compare

    def compare_spy(builder, pairs):
        pair_counts.append(pairs.distinct().count())
        original_compare(builder, pairs)

    monkeypatch.setattr(minhash._ComponentBuilder, "compare", compare_spy)
    return pair_counts


def test_variants_without_their_original_avoid_all_pairs_comparison(spark, counts):
    rng = random.Random(8)
    originals = {n: corpus.words(200, n) for n in (2, 3)}
    variants = [
        apply_random_edits(words, n, rng)
        for n, words in originals.items()
        for _ in range(400)
    ]
    rows = list(enumerate(map(" ".join, variants)))
    assert_same_rows(actual_groups(spark, rows), expected_groups(rows))
    assert sum(counts) < 25 * len(rows)


def test_large_groups_and_shared_passage_need_few_comparisons(spark, counts):
    rng = random.Random(5)
    original = corpus.words(200, "hot")
    passage = corpus.random_text(90, "q")
    variants = [" ".join(apply_random_edits(original, 1, rng)) for _ in range(600)]
    quoting_texts = [f"{passage} {corpus.random_text(25, seed)}" for seed in range(600)]
    texts = [
        *variants,
        *quoting_texts,
        *variants[:1] * 600,
        f"{quoting_texts[7]} again",
    ]
    actual = sorted(
        actual_groups(spark, list(enumerate(texts))), key=lambda row: row["doc_id"]
    )
    expected_components = [*[0] * 600, *range(600, 1200), *[0] * 600, 607]
    assert [row["component_id"] for row in actual] == expected_components
    assert sum(counts) < 3 * len(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = records(
        find_near_copies(corpus.make_edge_case_df(spark), SimilarityConfig(5, 85))
    )
    corpus.assert_input_preserved(result, ADDED_COLUMNS)
    actual = [
        {name: row[name] for name in ["doc_id", *ADDED_COLUMNS]} for row in result
    ]
    assert_same_rows(actual, expected_groups(corpus.edge_case_rows()))


def test_empty_input_returns_no_rows(spark):
    assert actual_groups(spark, []) == []
