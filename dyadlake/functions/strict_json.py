"""Strict parsing of JSON objects with Spark's built-in functions.

By default, `from_json` accepts single quotes, NaN and trailing text, and coerces numbers to
strings in string fields. Validation must distinguish all of these from a valid record.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def with_json_object(
    df: DataFrame, json_col: str, fields: Mapping[str, str], struct_col: str
) -> DataFrame:
    """Parse `json_col` into `struct_col`, which is null unless the input is exactly one JSON object.

    Field names are case-sensitive, fields not in `fields` are ignored, and duplicate keys use the
    last value. A field declared as a string stores any other JSON value as compact JSON text;
    declare it as a variant to preserve its JSON type for `is_json_type`.
    """
    schema = ", ".join(f"{field} {sql_type}" for field, sql_type in fields.items())
    parsed = F.from_json(json_col, f"{schema}, _malformed STRING", _STRICT_JSON_OPTIONS)
    # Explode a single-element array so that downstream filters do not each re-parse the JSON.
    df = df.withColumn(
        struct_col, F.explode(F.array(F.when(_is_single_json_object(json_col), parsed)))
    )
    # Check syntax separately: valid JSON is also flagged as malformed if a variant cannot
    # represent one of its values.
    syntax_error = F.from_json(
        json_col, "_none STRING, _malformed STRING", _STRICT_JSON_OPTIONS
    )["_malformed"]
    is_well_formed = F.col(f"{struct_col}._malformed").isNull() | syntax_error.isNull()
    return df.withColumn(struct_col, F.when(is_well_formed, F.col(struct_col)))


def _is_single_json_object(json_col: str) -> Column:
    """Return whether the text starts with a JSON object and has no trailing content.

    The text is wrapped in an array and followed by a sentinel, which must parse as the second
    element. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    json_array = F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    return F.col(json_col).rlike(r"^[ \t\r\n]*\{") & (
        F.get_json_object(json_array, "$[1]") == sentinel
    )


def is_json_type(field: str, sql_type: str) -> Column:
    """Return whether the variant `field` is missing, null, or of a JSON type matching `sql_type`."""
    actual_type = f"schema_of_variant({field})"
    type_check = {
        "string": f"{actual_type} = 'STRING'",
        "boolean": f"{actual_type} = 'BOOLEAN'",
        "bigint": f"{actual_type} = 'BIGINT'",
        "int": f"{actual_type} = 'BIGINT' AND try_cast({field} AS INT) IS NOT NULL",
        "double": f"{actual_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
        "array<string>": f"""
            forall(try_cast({field} AS ARRAY<VARIANT>), x -> schema_of_variant(x) <=> 'STRING')""",
    }[sql_type]
    return F.expr(
        f"{field} IS NULL OR is_variant_null({field}) OR ({type_check}) IS TRUE"
    )


def has_json_types(struct_col: str, fields: Mapping[str, str]) -> Column:
    """Return whether every variant field of `struct_col` matches its declared SQL type."""
    checks = [
        is_json_type(f"{struct_col}.{field}", sql_type)
        for field, sql_type in fields.items()
    ]
    return reduce(and_, checks, F.col(f"{struct_col}._malformed").isNull())
