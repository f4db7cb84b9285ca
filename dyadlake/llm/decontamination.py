"""Benchmark decontamination by winnowing.

The fingerprint of a window of words is its minimum k-gram hash. A window shared by a document and a
benchmark item has the same fingerprint in both, so joining on fingerprints has no false negatives.
Each candidate match is then expanded to the few full windows that produced it, and these are
verified against the benchmark's distinct windows. This makes the result exact and avoids
document-item join fan-out on boilerplate phrases shared by many items.
The method follows Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting"
(2003).
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.bit_filter import BlockedBloomFilter, without
from dyadlake.llm.columns import make_text_udf
from dyadlake.llm.hashing import gram_hashes, word_hashes
from dyadlake.llm.rows import (
    ROW_KEY_COLUMNS,
    join_results,
    pack_columns,
    row_key,
    unpack_columns,
)
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

GRAM_WORDS = 6
FILTER_BITS_PER_FINGERPRINT = 1024

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# A `passage` spans the consecutive windows that share the fingerprint, from word offset `start`.
_PROBES_TYPE = "array<struct<window int, fingerprint long, start int, passage string>>"
_WINDOW_KEY = ["fingerprint", "words"]


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALISATION_TABLE).split()


def winnow(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum k-gram hash of each sliding window of `window` words.

    Consecutive windows with the same hash form one run. Returns each run's start position and hash.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    k = min(GRAM_WORDS, window)
    grams = gram_hashes(hashes, k).view(np.int64)
    min_hashes = sliding_window_view(grams, len(hashes) - window + 1).min(axis=0)
    starts = np.flatnonzero(np.append(True, min_hashes[1:] != min_hashes[:-1]))
    return starts, min_hashes[starts]


def _build_probes(
    words: Sequence[bytes],
    hashes: np.ndarray,
    window: int,
    bloom: BlockedBloomFilter | None = None,
) -> list[tuple]:
    starts, fingerprints = winnow(hashes, window)
    indices = (
        np.flatnonzero(bloom.may_hold(fingerprints)) if bloom else range(len(starts))
    )
    stops = np.append(starts[1:] + window - 1, len(words))
    passages = (
        b" ".join(words[starts[i] : stops[i]]).decode(errors="replace") for i in indices
    )
    return [
        (window, fingerprints[i], starts[i], text) for i, text in zip(indices, passages)
    ]


def _explode_probes(probes: DataFrame) -> DataFrame:
    """Explode each probe into one row per window, with that window's `words` and `start`."""
    tokenised = probes.withColumn("passage", F.split("passage", " "))
    exploded = tokenised.selectExpr(
        "*", "explode(sequence(0, size(passage) - window)) AS shift"
    )
    words = F.expr("array_join(slice(passage, shift + 1, window), ' ')")
    return exploded.withColumns({"words": words, "start": F.expr("start + shift")})


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct `_WINDOW_KEY` in the benchmark with the `item_ids` that contain it."""

    def fingerprint_item(data: bytes) -> list[tuple]:
        words = _words(data)
        return (
            _build_probes(words, word_hashes(words), min(window, len(words)))
            if words
            else []
        )

    probes = benchmark.select(
        "item_id",
        F.inline(make_text_udf(fingerprint_item, _PROBES_TYPE)(F.col("text"))),
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        _explode_probes(probes)
        .groupBy(_WINDOW_KEY)
        .agg(F.max("window").alias("window"), item_ids)
    )


def _scan_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return each document's `ROW_KEY_COLUMNS`, `n_words` and `probes` that may match an item."""
    (window_sizes,) = items.agg(F.collect_set("window")).first()
    bloom = BlockedBloomFilter(
        items.select("fingerprint").distinct(), FILTER_BITS_PER_FINGERPRINT
    )

    def scan_document(data: bytes) -> tuple[int, list[tuple]]:
        words = _words(data)
        hashes = word_hashes(words)
        return len(words), [
            probe
            for size in window_sizes
            for probe in _build_probes(words, hashes, size, bloom)
        ]

    result = make_text_udf(scan_document, f"n_words long, probes {_PROBES_TYPE}")(
        F.col("text")
    )
    return docs.select(*row_key(), result.alias("found")).select(
        *ROW_KEY_COLUMNS, "found.*"
    )


def _match_windows(scanned: DataFrame, items: DataFrame) -> DataFrame:
    """Return `ROW_KEY_COLUMNS`, `item_ids` and `hit_words` positions for each matching window."""
    candidates = scanned.select(*ROW_KEY_COLUMNS, F.inline("probes")).join(
        items, "fingerprint", "left_semi"
    )
    matches = _explode_probes(candidates).join(items.drop("window"), _WINDOW_KEY)
    return matches.selectExpr(
        *ROW_KEY_COLUMNS, "item_ids", "sequence(start, start + window - 1) AS hit_words"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    require_positive(window=window)
    items = store(_item_windows(benchmark, window))
    scanned = store(_scan_documents(docs, items))
    return scanned, _match_windows(scanned, items)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every sequence of `window` words that a document shares with a `benchmark` item.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, compared ignoring ASCII case. Items shorter than `window` must match in
    full. Adds `n_words`, `hit_words` (zero-based positions of matched words), `item_ids` (sorted,
    distinct) and `contaminated`. A null or empty text on either side has no words and matches
    nothing. An item with a null id contributes to `hit_words` but is omitted from `item_ids`.
    """
    scanned, matches = _find_overlaps(docs, benchmark, window)
    cols = ("hit_words", "item_ids")
    aggs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
        for c in cols
    )
    doc_matches = matches.groupBy(*ROW_KEY_COLUMNS).agg(*aggs)
    results = (
        scanned.select(*ROW_KEY_COLUMNS, "n_words")
        .distinct()
        .join(store(doc_matches), ROW_KEY_COLUMNS, "left")
    )
    new_columns = {
        "n_words": F.col("n_words"),
        "hit_words": F.coalesce("hit_words", F.array()),
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": F.col("hit_words").isNotNull(),
    }
    return join_results(docs, results, new_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    _, matches = _find_overlaps(docs, benchmark, window)
    contaminated = store(matches.select(*ROW_KEY_COLUMNS).distinct())
    return unpack_columns(
        without(pack_columns(docs, *row_key()), contaminated, ROW_KEY_COLUMNS)
    )
