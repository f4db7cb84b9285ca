"""Column expressions shared by multiple operators."""

import json
from collections.abc import Callable
from contextlib import suppress
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal of any size that is sent in one JVM call and constant-folded."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def compact_literal(literal: Column) -> Column:
    """Encode a large array literal as a single block of bytes in Spark's row format.

    A regular literal holds one object per element, so every task deserialises the elements
    individually and every plan description prints them all. Compaction relies on Spark internals.
    If they are unavailable, the literal is returned unchanged, which is slower but equivalent.
    """
    with suppress(AttributeError, Py4JError):
        return _as_one_block(literal)
    return literal


def _as_one_block(literal: Column) -> Column:
    spark = SparkSession.active()
    plan = (
        spark.sql("VALUES 1")
        .select(literal.alias("value"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    value = plan.executeCollect()[0].getArray(0)
    data_type = plan.schema().head().dataType()
    sql = spark._jvm.org.apache.spark.sql
    expression = sql.catalyst.expressions.Literal(value, data_type)
    return Column(sql.classic.ExpressionUtils.column(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    empty_array = F.array().cast("array<int>")
    return F.aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. Neither cast validates or alters the bytes."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")


def make_text_udf(
    function: Callable[[bytes], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function that takes a text's bytes as an Arrow UDF. Nulls are passed as empty bytes.

    Texts arrive in Arrow batches and are converted to Python objects one at a time.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = (function(text.as_py() or b"") for text in texts)
        return pa.array(results, arrow_type, size=len(texts))

    return lambda text: process_batch(text.cast("binary"))
