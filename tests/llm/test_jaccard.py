"""Test the Jaccard similarity join and connected components against an all-pairs reference."""

import random
from collections import Counter

import pytest

from dyadlake.llm import bit_filter, jaccard, queries
from dyadlake.llm.components import connected_components
from dyadlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from tests.llm.brute_force import (
    components,
    jaccard_components,
    jaccard_edges,
    shingle_set,
)
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, column, records

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def make_near_duplicates(seed):
    """Generate clusters of edited copies above and below any threshold; half share a footer."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        members = [words(rng.choice([1, 3, 8, 30, 60, 120]), cluster_id, "abc")]
        for _ in range(8):
            edited = list(rng.choice(members))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randint(0, 2)] = words(
                rng.randint(0, 3), rng.random()
            )
            members.append(edited)
        texts += [
            " ".join(member + words(50 * (cluster_id % 2), "footer"))
            for member in members
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n_words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicate_components_match_brute_force(spark, n_words, percent):
    rows = make_near_duplicates(percent)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(n_words, percent)
    )
    assert_same_rows(
        records(result_df.select(RESULT_COLUMNS)),
        jaccard_components(rows, n_words, percent),
    )


def test_join_returns_all_edges_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_POSTINGS", 7)
    rows = make_near_duplicates(3) + [(900, None), (901, " ")]
    sets = [shingle_set(text, 5) for _, text in rows]
    edges = jaccard_edges(sets, 80)
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for shingles, (doc_id, _) in zip(sets, rows)
    ]
    degrees = Counter(node for edge in edges for node in edge)

    pairs_df, members_df = join_similar(make_documents_df(spark, rows))
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if {a, b} <= set(class_ids)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected_pairs != []
    actual = members_df.select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, actual)) == [
        (n, class_id, degrees[n]) for (n, _), class_id in zip(rows, class_ids)
    ]


def test_join_preserves_edge_case_rows_and_counts_duplicates(spark):
    pairs_df, members_df = join_similar(make_edge_case_df(spark))
    rows = records(members_df)
    assert_input_preserved(rows, ["class_id", "n_links"])
    assert [(row["class_id"], row["n_links"]) for row in rows if row["n_links"]] == [
        (5, 2)
    ] * 3
    assert records(pairs_df) == []


def test_components_are_exact_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    rows = make_near_duplicates(5)
    expected = {row["component_id"] for row in jaccard_components(rows, 5, 80)}
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert column(deduplicated_df, "doc_id", "doc_id") == sorted(expected)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(small_dir)]
    actual = records(queries.near_duplicate_components(spark, small_dir))
    assert_same_rows(actual, jaccard_components(rows, 4, 85))


def test_similarity_threshold_is_inclusive(spark):
    sizes = [(20, "at"), (17, "at"), (100, "under"), (84, "under")]
    rows = [(n, random_text(size + 3, seed)) for n, (size, seed) in enumerate(sizes)]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(4, 85)
    )
    assert column(result_df, "component_id", "doc_id") == [0, 0, 2, 3]


@pytest.mark.parametrize("length", [300, 50], ids=["all_linked", "just_not_linked"])
def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    spark, monkeypatch, length
):
    base = words(length, "base")
    pair_counts = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    monkeypatch.setattr(jaccard, "BLOCK_POSTINGS", 50)
    positions = [5 + n % (length - 10) for n in range(400)]
    rows = [
        (n, " ".join([*base[:pos], f"own{n}", *base[pos + 1 :]]))
        for n, pos in enumerate(positions)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows)).select(
        RESULT_COLUMNS
    )
    assert_same_rows(records(result_df), jaccard_components(rows, 5, 80))
    assert sum(pair_counts) < 10 * len(rows)


def make_templated_texts(n_texts, length):
    """Generate template copies with a unique word at one of 20 positions, plus a truncated copy."""
    base = words(length, "base")
    positions = (5 + n % 20 for n in range(n_texts))
    texts = [
        [*base[:pos], f"own{n}", *base[pos + 1 :]] for n, pos in enumerate(positions)
    ]
    return list(enumerate(map(" ".join, [*texts, base[:-8]])))


@pytest.mark.parametrize("length", [50, 46], ids=["linked_by_place", "not_linked"])
def test_comparisons_scale_linearly_for_near_threshold_texts(
    spark, monkeypatch, length
):
    join_counts = []
    original_join = jaccard._join_in_blocks

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(jaccard, "_join_in_blocks", join_spy)
    for rows in (make_templated_texts(400, length), make_templated_texts(800, length)):
        result_df = find_near_duplicates(make_documents_df(spark, rows)).select(
            RESULT_COLUMNS
        )
        assert_same_rows(records(result_df), jaccard_components(rows, 5, 80))
    assert join_counts[1] <= 2.2 * join_counts[0]


def test_edge_case_rows_are_grouped_by_text_only(spark):
    result_df = find_near_duplicates(make_edge_case_df(spark))
    assert_input_preserved(records(result_df), RESULT_COLUMNS[1:])
    assert_same_rows(
        records(result_df.select(RESULT_COLUMNS)),
        jaccard_components(edge_case_rows(), 5, 80),
    )


def test_keeps_one_row_per_component_with_duplicate_rows(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A  b"),
        (3, "a\nb"),
        (7, ""),
        (7, ""),
        (None, "c"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert column(deduplicated_df, "doc_id", "doc_id") == [None, 2, 7, 7]


def test_empty_input_returns_no_rows(spark):
    assert records(find_near_duplicates(make_documents_df(spark, []))) == []
    assert [records(df) for df in join_similar(make_documents_df(spark, []))] == [
        [],
        [],
    ]


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *(tuple(rng.choices(range(60, 200), k=2)) for _ in range(90)),
    ]
    roots = dict(connected_components(spark.createDataFrame(edges)).collect())
    groups = components(range(200), edges)
    assert roots == {
        node: min(group) for node, group in groups.items() if node != min(group)
    }
