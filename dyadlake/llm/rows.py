"""Helpers for preserving input rows through joins without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["key_id", "key_hash"]
MAX_DOC_ID = 2**63 - 1


def sortable_id() -> Column:
    """Return `doc_id` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def row_key() -> list[Column]:
    """Build the `ROW_KEY_COLUMNS` join key. Rows share a key only if `doc_id` and `text` match.

    Joining on this key matches results to the correct row even when IDs are null or duplicated,
    and distributes duplicates of the same text across tasks.
    """
    text_hash = F.xxhash64("text", F.col("doc_id").isNull())
    return [sortable_id().alias("key_id"), text_hash.alias("key_hash")]


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def pack_columns(rows: DataFrame, *temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    return rows.select(F.struct("*").alias("row"), *temp_columns)


def unpack_columns(
    packed: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse `pack_columns` and append `new_columns`, replacing columns with the same name."""
    new_columns = new_columns or {}
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    # Use two projections so an unpacked column cannot shadow a temporary column of the same name.
    computed = packed.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    return computed.select(
        *(F.col("row")[name].alias(name) for name in names), *new_columns
    )


def join_results(
    docs: DataFrame, results: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Add `new_columns` to `docs` by left-joining `results`, which must be unique by row key."""
    return unpack_columns(
        pack_columns(docs, *row_key()).join(results, ROW_KEY_COLUMNS, "left"),
        new_columns,
    )
