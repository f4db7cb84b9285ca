"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key_id",
    "Score",
    "digest",
    "size",
    "kept",
    "shard",
    "found",
    "a.b",
    "c d",
)


def words(count, seed, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count, seed, alphabet="abcdefghij"):
    return " ".join(words(count, seed, alphabet))


def table(rows, id_col="doc_id"):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark, rows, id_col="doc_id"):
    """Create a DataFrame from (id, text) pairs."""
    return spark.createDataFrame(table(rows, id_col))


def edge_case_rows():
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    shared = random_text(60, "shared")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, shared),
        (5, shared),
        (5, random_text(40, "same id")),
        (None, shared.upper()),
        (None, random_text(30, "no id")),
        (None, None),
        (-7, "Grüße, 世界! \U0001f98a \x00 it's 42"),
        (8, random_text(45_000, "long")),
        (9, "x" * 70_000),
    ]


def make_edge_case_df(spark):
    """Create a DataFrame of `edge_case_rows` plus `CONFLICTING_COLUMNS`, each set to its name."""
    arrow_table = table(edge_case_rows())
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table))
        )
    return spark.createDataFrame(arrow_table)


def assert_input_preserved(result, added_cols):
    """Assert that rows match `edge_case_rows` and columns not in `added_cols` are unchanged."""
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        edge_case_rows()
    )
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_cols
    ]
    assert list(result[0]) == ["doc_id", "text", *passthrough_cols, *added_cols]
    assert all(row[name] == name for row in result for name in passthrough_cols)


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_tables(data_dir, **tables):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def duckdb_rows(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table().to_pylist()
