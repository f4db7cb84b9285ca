"""Test whitening against exact integer arithmetic and NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dyadlake.llm.queries import whitened_embeddings
from dyadlake.llm.whitening import fit_whitening, whiten
from tests.llm import corpus
from tests.support import column, records

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 2.0],
    [1.0, 2.0],
]


def table(vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def random_correlated_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def exact_centred(vectors):
    """Return `n * x - S` as Python integers, for all quantized vectors and the distinct ones."""
    points = [tuple(math.floor(256 * entry) for entry in vector) for vector in vectors]
    distinct = np.array(sorted(set(points)), object)
    return tuple(
        len(distinct) * rows - distinct.sum(axis=0)
        for rows in (np.array(points, object), distinct)
    )


def test_report_matches_numpy_reference(spark, small_dir):
    source_rows = sorted(
        corpus.read_sample_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    centred, distinct = exact_centred([row["embedding"] for row in source_rows])
    n = len(distinct)
    variances, axes = np.linalg.eigh((distinct.T @ distinct / n**3).astype(float))
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = (centred / n).astype(float) @ axes[:, :4] / np.sqrt(variances[:4])

    report = (
        whitened_embeddings(spark, small_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: report[name].to_numpy().reshape(-1, 4) for name in report.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-9)
    assert np.allclose(actual["explained"], variances[:4] / variances.sum(), rtol=1e-12)
    assert actual["deviation"][:, 3].tolist() == (centred**2).sum(axis=1).tolist()
    assert (actual["component"] == [1, 2, 3, 4]).all()
    assert (actual["n"] == n).all()
    assert actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(("offset", "spread"), [(0, 1), (1e12, 1), (-3e15, 1e14)])
def test_covariance_is_exact_for_any_magnitude_and_partitioning(spark, offset, spread):
    vectors = (
        offset + random_correlated_vectors(2500, 5) * [spread, 1, spread, 1, 1]
    ).tolist()
    _, distinct = exact_centred(vectors)
    for n_partitions in (1, 7):
        df = spark.createDataFrame(table(vectors)).repartition(n_partitions)
        whitening, _ = fit_whitening(df)
        assert (whitening.moments.scatter * len(distinct)).tolist() == (
            distinct.T @ distinct
        ).tolist()


def test_duplicates_count_once_and_invalid_vectors_yield_nulls(spark):
    distinct = random_correlated_vectors(40, 3).tolist()
    input_table = table([*distinct, *distinct[:1] * 200, *INVALID_VECTORS])
    for name in ("point", "row", "Whitened", "a.b"):
        input_table = input_table.append_column(
            name, pa.array([name] * len(input_table))
        )
    whitening, error = fit_whitening(spark.createDataFrame(input_table))
    result = records(whiten(spark.createDataFrame(input_table), whitening), "vec_id")
    preserved_columns = ["vec_id", "embedding", "point", "row", "a.b"]
    assert list(result[0]) == [*preserved_columns, "whitened", "deviation"]
    assert {row["point"] for row in result} == {"point"}

    whitened = np.array([row["whitened"] for row in result[:240]])
    assert np.allclose(np.cov(whitened[:40].T, bias=True), np.eye(3))
    assert np.allclose(whitened[40:], whitened[0])
    assert (whitening.moments.n, error < 1e-10) == (40, True)
    assert {(row["whitened"], row["deviation"]) for row in result[240:]} == {
        (None, None)
    }


def test_equal_variances_yield_identity_covariance(spark):
    df = spark.createDataFrame(
        table([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    )
    whitening, error = fit_whitening(df)
    assert whitening.explained.tolist() == [0.5, 0.5]
    assert error < 1e-12


def test_deviation_is_null_on_int64_overflow_and_vector_is_still_whitened(spark):
    df = spark.createDataFrame(table([[1e30], [-1e30]]))
    result_df = whiten(df, fit_whitening(df)[0])
    assert column(result_df, "deviation") == [None, None]
    assert np.allclose(column(result_df, "whitened", "vec_id"), [[1], [-1]])


@pytest.mark.parametrize(
    ("vectors", "n_rows"),
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.0, 0.0], [1.0, 2.0], [2.0, 4.0]], 3),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, n_rows):
    data_dir = corpus.write_tables(tmp_path, embeddings=table(vectors))
    assert column(whitened_embeddings(spark, data_dir), "component") == [1] * n_rows
