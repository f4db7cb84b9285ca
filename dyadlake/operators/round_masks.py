"""Sets of round numbers encoded as bitmasks.

Rounds 1 to 25 map to the bits of word 0, rounds 26 to 50 to word 1, and so on in both directions.
`bit_or` ignores duplicates and supports map-side aggregation, so checking which rounds exist
requires neither a sort nor a shuffle of the individual rounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SIZE = 25
FULL_WORD = (1 << WORD_SIZE) - 1


def with_word_position(df: DataFrame) -> DataFrame:
    """Add each round's word index (`word`, a grouping key) and bit offset in that word (`place`)."""
    return df.selectExpr(
        "*",
        f"floor((round - 1L) / {WORD_SIZE}) AS word",
        f"int(pmod(round - 1L, {WORD_SIZE})) AS place",
    )


def round_mask_agg(condition: str = "true") -> Column:
    """Aggregate a word's rounds that satisfy the SQL `condition` into a bitmask."""
    return F.expr(f"bit_or(IF({condition}, shiftleft(1L, place), 0L))")


def mask_up_to(last_round_col: str) -> Column:
    """Return the bitmask of the word's rounds from 1 through the value of `last_round_col`."""
    n_bits = (
        f"int(least(greatest({last_round_col} - word * {WORD_SIZE}, 0), {WORD_SIZE}))"
    )
    return F.expr(f"IF(word < 0, 0, shiftleft(1L, {n_bits}) - 1)")


def first_round(mask: Column) -> Column:
    """Return the lowest round in the word's `mask`, or null if no bit is set."""
    return F.when(
        mask != 0, F.col("word") * WORD_SIZE + F.bit_count(mask.bitwiseXOR(mask - 1))
    )


def find_first_gaps(word_masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, count the rounds present from round 1 onwards and find the first missing one.

    `word_masks` must have the key columns, `word` and `mask`. The first gap is in word 0 or in the
    word after a full word, so those words are added with empty masks in case they are missing.
    """
    with_successors = f"""inline(array(
        named_struct('word', word, 'mask', mask),
        named_struct('word', IF(mask = {FULL_WORD} AND word >= 0, word + 1, 0), 'mask', 0L)))"""
    merged = (
        word_masks.selectExpr(*keys, with_successors)
        .where("word >= 0")
        .groupBy(*keys, "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    return merged.groupBy(*keys).agg(
        F.sum(F.bit_count("mask")).alias("n_present"),
        F.min(first_round(F.col("mask").bitwiseXOR(FULL_WORD))).alias("first_gap"),
    )
