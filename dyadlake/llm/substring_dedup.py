"""Suffix-array deduplication: remove every long byte substring that occurs more than once.

Each sliding window of a text has an anchor (its minimizer): the minimum hash of the n-grams it
contains. Identical windows have the same anchor, so texts are split into pieces whose windows share
an anchor, and the pieces are partitioned by anchor. Each task merges the Burrows-Wheeler transforms
of shards of pieces and extracts the repeated intervals from the result; see `bwt`.

No repeats are missed. An anchor that occurs only once cannot belong to a repeat, and identical
pieces are shuffled once with an occurrence count. The pieces of a skewed anchor are split again
using longer n-grams, up to the full window length, so no task receives an unbounded group.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.llm import bwt
from dyadlake.llm.columns import concat_bytes, let, make_text_udf
from dyadlake.llm.hashing import GOLDEN_RATIO_64, mix64
from dyadlake.llm.rows import ROW_KEY_COLUMNS, join_results, row_key, text_bytes
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

MAX_PIECE_WINDOWS = 256
SLICE_BYTES = 2**18
MERGE_BYTES = 2**16

_PIECE_KEY = ["anchor", "digest"]
_PIECE_COLUMNS = [*_PIECE_KEY, "offset", "n_windows", "periodic"]
_SPANS_TYPE = "array<struct<start:long,stop:long>>"


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `current_width` to `width` by repeated doubling."""
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def window_anchors(data: bytes, length: int, gram: int) -> np.ndarray:
    """Return the minimum hash of the `gram`-byte n-grams in each window of `length` bytes."""
    word_size = max(size for size in (1, 2, 4, 8) if size <= gram)
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    gram_hashes = _sliding_reduce(
        words, word_size, gram, lambda left, right: mix64(left) + right
    )
    return _sliding_reduce(
        (gram_hashes * GOLDEN_RATIO_64).view(np.int64), 1, length - gram + 1, np.minimum
    )


def split_into_pieces(data: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Split a text into pieces covering each window exactly once; return their `_PIECE_COLUMNS`.

    All windows in a piece contain the bytes from the last window's start to the first window's
    end. Two windows can be equal only if those bytes also occur earlier in the piece, in which
    case it is flagged as `periodic`.
    """
    results = [np.empty((len(_PIECE_COLUMNS), 0), np.int64)]
    for offset in range(0, len(data) - length + 1, SLICE_BYTES):
        chunk = data[offset : offset + SLICE_BYTES + length - 1]
        anchors = window_anchors(chunk, length, gram)
        boundaries = [
            0,
            *((anchors[1:] != anchors[:-1]).nonzero()[0] + 1).tolist(),
            len(anchors),
        ]
        starts = [
            start
            for run in pairwise(boundaries)
            for start in range(*run, MAX_PIECE_WINDOWS)
        ]
        pieces = [
            chunk[a : b + length - 1] for a, b in pairwise([*starts, len(anchors)])
        ]
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64).view(
            np.int64
        )
        periodic = [
            piece.find(piece[-length:length]) < len(piece) - length for piece in pieces
        ]
        n_windows, starts = [len(piece) - length + 1 for piece in pieces], np.array(
            starts
        )
        results.append(
            np.array([anchors[starts], digests, offset + starts, n_windows, periodic])
        )
    return tuple(np.concatenate(results, axis=1))


def _piece_occurrences(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return one row per piece occurrence: the text's row key, `copies` and `_PIECE_COLUMNS`."""
    schema = ", ".join(f"{name} array<long>" for name in _PIECE_COLUMNS)
    pieces = make_text_udf(lambda data: split_into_pieces(data, length, gram), schema)(
        F.col("data")
    )
    materialized = store(
        texts.select(*ROW_KEY_COLUMNS, "copies", pieces.alias("cut")).select(
            *ROW_KEY_COLUMNS, "copies", "cut.*"
        )
    )
    return materialized.select(
        *ROW_KEY_COLUMNS, "copies", F.inline(F.arrays_zip(*_PIECE_COLUMNS))
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep only the occurrences whose anchor may belong to a repeated window."""
    weight = F.sum(F.col("copies") + F.col("periodic")).alias("weight")
    shared_anchors = store(
        occurrences.groupBy("anchor").agg(weight).where("weight > 1").select("anchor")
    )
    return occurrences.drop("periodic").join(shared_anchors, "anchor", "left_semi")


def _distinct_pieces(
    texts: DataFrame, occurrences: DataFrame, length: int
) -> DataFrame:
    """Deduplicate by `_PIECE_KEY`, returning `data`, `copies` and the anchor's `n_pieces`."""
    source = F.min(F.struct(*ROW_KEY_COLUMNS, "offset", "n_windows")).alias("source")
    pieces = store(
        occurrences.groupBy(*_PIECE_KEY).agg(F.sum("copies").alias("copies"), source)
    )
    anchor_counts = store(pieces.groupBy("anchor").agg(F.count("*").alias("n_pieces")))
    piece_ref = F.struct(
        *_PIECE_KEY, "copies", "n_pieces", "source.offset", "source.n_windows"
    )
    refs_by_text = pieces.join(anchor_counts, "anchor").groupBy(
        *(F.col("source")[k].alias(k) for k in ROW_KEY_COLUMNS)
    )
    refs_by_text = refs_by_text.agg(F.collect_list(piece_ref).alias("orders"))

    def extract_pieces(data: Column) -> Column:
        def attach_data(ref: Column) -> Column:
            start = ref["offset"] + 1
            size = ref["n_windows"] + length - 1
            return ref.withField(
                "data", F.substring(data, start.cast("int"), size.cast("int"))
            )

        return F.transform("orders", attach_data)

    # Every read of a binary column copies it, so bind it once for all pieces of the text.
    sources = (
        texts.select(*ROW_KEY_COLUMNS, "data")
        .join(refs_by_text, ROW_KEY_COLUMNS)
        .dropDuplicates(ROW_KEY_COLUMNS)
    )
    return sources.select(F.inline(let(F.col("data"), extract_pieces))).drop(
        "offset", "n_windows"
    )


def _merge_by_anchor(pieces: DataFrame, length: int) -> DataFrame:
    """Return `_PIECE_KEY`, `start` and `stop` for each run of repeated windows in `pieces`."""

    def find_repeats(rows: list[tuple]) -> pa.RecordBatch:
        anchors, digests, copies, strings = zip(*rows)
        piece_index, start, stop = bwt.find_repeated_windows(strings, copies, length)
        columns = [
            np.array(anchors)[piece_index],
            np.array(digests)[piece_index],
            start,
            stop,
        ]
        return pa.record_batch(columns, [*_PIECE_KEY, "start", "stop"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, n_bytes = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            for row in group:
                buffer.append(row)
                n_bytes += len(row[-1])
            if n_bytes >= MERGE_BYTES:
                yield find_repeats(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield find_repeats(buffer)

    partitioned = pieces.select(*_PIECE_KEY, "copies", "data").repartition("anchor")
    schema = "anchor long, digest long, start long, stop long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        process_partition, schema
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, gram_sizes: Sequence[int], max_pieces: int
) -> DataFrame:
    """Return the row key, `start` and `stop` for each run of repeated windows in `data`.

    Each input row counts as `copies` occurrences.
    """
    occurrences = store(
        _filter_shared_anchors(_piece_occurrences(texts, length, gram_sizes[0]))
    )
    pieces = store(_distinct_pieces(texts, occurrences, length))
    is_skewed = (F.col("n_pieces") > max_pieces) & F.lit(len(gram_sizes) > 1)
    repeats = store(_merge_by_anchor(pieces.where(~is_skewed), length))
    skewed = pieces.where(is_skewed).withColumnsRenamed(
        dict(zip(_PIECE_KEY, ROW_KEY_COLUMNS))
    )
    if not skewed.isEmpty():
        repeats = repeats.union(
            store(_find_repeated_spans(skewed, length, gram_sizes[1:], max_pieces))
        )
    joined = occurrences.join(repeats, _PIECE_KEY)
    return joined.selectExpr(
        *ROW_KEY_COLUMNS, "offset + start AS start", "offset + stop AS stop"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes the spans are sorted and not nested."""

    def starts_run(span: Column, index: Column) -> Column:
        return F.coalesce(F.get(spans, index - 1)["stop"] < span["start"], F.lit(True))

    def ends_run(span: Column, index: Column) -> Column:
        return F.coalesce(F.get(spans, index + 1)["start"] > span["stop"], F.lit(True))

    starts = F.filter(spans, starts_run)["start"]
    stops = F.filter(spans, ends_run)["stop"]
    return F.arrays_zip(starts, stops).cast(_SPANS_TYPE)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in the sorted `spans` from `data`."""
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    return concat_bytes(
        F.zip_with(starts, stops, lambda a, b: F.substring(data, a + 1, b - a))
    )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_anchor_pieces: int = 4096
) -> DataFrame:
    """Remove every substring of at least `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a single text, but
    matches never cross document boundaries. Adds `removed_spans` (maximal UTF-8 byte ranges
    `[start, stop)`), `kept_bytes`, and `kept_text`, in which partially removed characters become
    U+FFFD. Null text is treated as empty, and a duplicate row counts as another occurrence.

    `max_anchor_pieces` limits how many pieces are merged for one anchor before it is split; it
    never affects the result. The cost is linear in text length, even when a very long text is
    duplicated in full.
    """
    require_positive(length=length, max_anchor_pieces=max_anchor_pieces)
    gram_sizes = sorted(
        {length // 6 or 1, length - length // 3, length - length // 25, length}
    )
    texts = docs.select(
        *row_key(), text_bytes().alias("data"), F.lit(1).alias("copies")
    )
    runs = _find_repeated_spans(texts, length, gram_sizes, max_anchor_pieces)
    span = F.struct("start", (F.col("stop") + length - 1).alias("stop"))
    spans = let(F.sort_array(F.collect_set(span)), _merge_spans).alias("spans")
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    kept_bytes = let(data, lambda bound_data: _remove_spans(bound_data, removed_spans))
    new_columns = {
        "removed_spans": removed_spans,
        "kept_bytes": kept_bytes,
        "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
    }
    return join_results(
        docs, store(runs.groupBy(*ROW_KEY_COLUMNS).agg(spans)), new_columns
    )
