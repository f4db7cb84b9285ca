"""Collocation mining based on exact n-gram counts per language.

Words are counted first, followed by phrases of increasing length. Each task counts phrases, encoded
as word ids, in a HAT-trie (see `hat_trie`) and spills whole subtrees as sorted runs. The runs are
split by prefix partition, shuffled, and merged within each partition to give exact totals.

A phrase can be frequent only if both of its (n-1)-grams are frequent. A size-bounded Bloom filter
of those prunes most rare phrases before they reach the trie, with no false negatives.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.bit_filter import BlockedBloomFilter
from dyadlake.llm.hashing import iter_chunks, mix64, word_hashes
from dyadlake.llm.hat_trie import Counts, count_in_runs, merge_runs, phrase_hashes
from dyadlake.llm.steps import store
from dyadlake.operators.positions import with_position
from dyadlake.operators.skew import collect_bounded
from dyadlake.settings import require_positive

UNDETERMINED = "und"
SCORE_SCALE = 1_000_000
FILTER_BITS_PER_PHRASE = 16

# Phrases cannot span these delimiters. Spaces and tabs only separate words within a phrase.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    b"\t" + _PHRASE_DELIMITERS, b" " + b"." * len(_PHRASE_DELIMITERS)
).lower()


@dataclass(frozen=True)
class MemoryLimits:
    """Limits on per-task memory usage. They do not affect results.

    Attributes:
        trie_entries: Number of distinct phrases a task holds before spilling.
        partition_words: Number of corpus words per prefix partition.
        id_bits: Number of bits in a word id. With fewer bits, more words need a substitute id.
    """

    trie_entries: int = 2**20
    partition_words: int = 2**19
    id_bits: int = 63

    def __post_init__(self):
        require_positive(
            trie_entries=self.trie_entries, partition_words=self.partition_words
        )
        if not 0 < self.id_bits < 64:
            raise ValueError(f"id_bits must be from 1 to 63, got {self.id_bits}")


@dataclass(frozen=True)
class _WordIds:
    """Word ids that are consistent across tasks without a shared vocabulary.

    An id is an even-valued hash of the word and its language. The few words with hash collisions
    get odd ids from `substitutes`, so the counts of distinct words are never merged.
    """

    bits: int
    substitutes: Mapping[tuple[str, bytes], int] = field(default_factory=dict)

    def of(self, lang: str, words: pa.Array) -> np.ndarray:
        tokens = words.to_pylist()
        salt = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        ids = (
            mix64(word_hashes(tokens) + salt)
            >> np.uint64(64 - self.bits)
            << np.uint64(1)
        )
        if self.substitutes:
            overrides = np.array(
                [self.substitutes.get((lang, w), 0) for w in tokens], np.uint64
            )
            ids = np.where(overrides, overrides, ids)
        return ids


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise `texts`, returning the lowercased words and the segment index of each word."""
    raw = np.frombuffer(
        b".".join([b"", *texts.to_pylist(), b""]).translate(_NORMALISATION_TABLE),
        np.uint8,
    )
    is_delimiter = raw == ord(".")
    in_word = (raw != ord(" ")) & ~is_delimiter
    starts, stops = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = map(pa.py_buffer, (np.append(0, np.cumsum(stops - starts)), raw[in_word]))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    return words, np.flatnonzero(is_delimiter).searchsorted(starts, "right")


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in batch["lang"].unique():
        yield lang.as_py(), batch["data"].filter(pc.equal(batch["lang"], lang))


def _count_words(texts: DataFrame, word_ids: _WordIds) -> DataFrame:
    """Return the hashed `id` and frequency `f` of each `lang` and `word` pair."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lang_texts in (
            group for batch in batches for group in _split_by_language(batch)
        ):
            tokens = pa.chunked_array(
                split_pieces(chunk)[0] for chunk in iter_chunks(lang_texts)
            )
            words, counts = tokens.value_counts().flatten()
            columns = [pa.repeat(lang, len(words)), words.cast(pa.binary()), counts]
            yield pa.record_batch(columns, ["lang", "word", "f"])

    @F.arrow_udf("long")
    def compute_ids(langs: pa.Array, words: pa.Array) -> pa.Array:
        ids = np.empty(len(words), np.uint64)
        for lang in langs.unique():
            indices = pc.indices_nonzero(pc.equal(langs, lang)).to_numpy()
            ids[indices] = word_ids.of(lang.as_py(), words.take(indices))
        return pa.array(ids.view(np.int64))

    counts = texts.mapInArrow(count_partition, "lang string, word binary, f long")
    counts = counts.groupBy("lang", "word").agg(F.sum("f").alias("f"))
    return counts.withColumn("id", compute_ids("lang", "word"))


def _frequent_words(
    words: DataFrame, word_ids: _WordIds, min_count: int
) -> tuple[DataFrame, _WordIds]:
    """Return the frequent words as one-word phrases, and an id mapping that keeps them unique."""
    dup_ids = words.groupBy("id").agg(
        F.count("*").alias("n_words"), F.sum("f").alias("f")
    )
    dup_ids = store(
        dup_ids.where((F.col("n_words") > 1) & (F.col("f") >= min_count)).select("id")
    )
    frequent = words.where(F.col("f") >= min_count)
    if not dup_ids.isEmpty():
        substitute_id = (2 * F.monotonically_increasing_id() + 1).alias("substitute")
        collisions = store(
            words.join(dup_ids, "id").select("lang", "word", substitute_id)
        )
        rows = collect_bounded(collisions, "The list of words with clashing ids")
        word_ids = replace(
            word_ids, substitutes={(lang, bytes(w)): id_ for lang, w, id_ in rows}
        )
        frequent = frequent.join(collisions, ["lang", "word"], "left")
        frequent = frequent.withColumn("id", F.coalesce("substitute", "id"))
    columns = ("array(id) AS ids", "id AS hash", "f", "lang", "string(word) AS phrase")
    return store(frequent.selectExpr(*columns)), word_ids


def _candidate_phrases(
    batches: Iterator[pa.RecordBatch],
    width: int,
    word_ids: _WordIds,
    subphrase_filter: BlockedBloomFilter,
) -> Iterator[np.ndarray]:
    """Yield the word ids of each potentially frequent `width`-word phrase within a segment."""
    for lang, lang_texts in (
        group for batch in batches for group in _split_by_language(batch)
    ):
        for words, segment_ids in map(split_pieces, iter_chunks(lang_texts)):
            if len(words) < width:
                continue
            encoded = words.dictionary_encode()
            ids = word_ids.of(lang, encoded.dictionary)[encoded.indices.to_numpy()]
            n_subphrases = len(ids) - width + 2
            in_filter = subphrase_filter.may_hold(
                phrase_hashes(ids[k : k + n_subphrases] for k in range(width - 1))
            )
            same_segment = segment_ids[: 1 - width] == segment_ids[width - 1 :]
            starts = np.flatnonzero(in_filter[:-1] & in_filter[1:] & same_segment)
            yield ids[starts + np.arange(width)[:, None]]


def _prefix_partitions(
    ids: np.ndarray, hot_prefixes: BlockedBloomFilter, n_partitions: int
) -> np.ndarray:
    """Hash-partition each phrase by its shortest prefix not in `hot_prefixes`, else by all ids."""
    prefixes = np.empty(ids.shape[1], np.int64)
    pending = np.arange(ids.shape[1])
    for length in range(1, len(ids) + 1):
        prefixes[pending] = phrase_hashes(ids[:length].take(pending, axis=1))
        pending = pending[hot_prefixes.may_hold(prefixes[pending])]
    return (mix64(prefixes.view(np.uint64)) % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )


def _split_run_by_partition(run: Counts, partitions: np.ndarray) -> pa.RecordBatch:
    """Split a sorted run into one row per partition, preserving the sort order."""
    part_ids, sizes = np.unique(partitions, return_counts=True)
    grouped = run.pick(partitions.argsort(kind="stable"))
    parts = [
        grouped.between(*bounds) for bounds in pairwise(np.append(0, np.cumsum(sizes)))
    ]
    ids, counts = ([array.tobytes() for array in column] for column in zip(*parts))
    return pa.record_batch(
        {"partition": part_ids.astype(np.int64), "ids": ids, "counts": counts}
    )


def _merge_partitions(
    batches: Iterator[pa.RecordBatch], width: int, max_buffered: int
) -> Iterator[Counts]:
    """Yield each partition's totals from `_split_run_by_partition` rows grouped by partition."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, partition_rows in groupby(rows, itemgetter(0)):
        runs, n_buffered = [], 0
        for _, ids, counts in partition_rows:
            ids = np.frombuffer(ids, np.uint64).reshape(width, -1)
            runs.append(Counts(ids, np.frombuffer(counts, np.int64)))
            n_buffered += ids.shape[1]
            if n_buffered > max_buffered:
                runs, n_buffered = [merge_runs(runs)], 0
        yield merge_runs(runs)


def _count_phrases(
    texts: DataFrame,
    levels: list[DataFrame],
    word_ids: _WordIds,
    n_words: int,
    min_count: int,
    limits: MemoryLimits,
) -> DataFrame:
    """Return `ids`, `hash` and `f` for frequent phrases one word longer than the last level."""
    width = len(levels) + 1
    frequent = reduce(DataFrame.union, levels)
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = (n_words // (limits.partition_words * n_tasks) + 1) * n_tasks
    subphrase_filter = BlockedBloomFilter(
        levels[-1].select("hash"), FILTER_BITS_PER_PHRASE
    )
    # To limit skew, a prefix with over 10% of a partition's words is split by its next word.
    hot_prefixes = BlockedBloomFilter(
        frequent.where(F.col("f") > n_words // (10 * n_partitions)).select("hash")
    )

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _candidate_phrases(batches, width, word_ids, subphrase_filter)
        for run in count_in_runs(phrases, width, limits.trie_entries):
            yield _split_run_by_partition(
                run, _prefix_partitions(run.ids, hot_prefixes, n_partitions)
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in _merge_partitions(batches, width, limits.trie_entries):
            ids, counts = totals.pick(np.flatnonzero(totals.counts >= min_count))
            id_lists = pa.FixedSizeListArray.from_arrays(
                ids.T.ravel().view(np.int64), width
            )
            columns = [id_lists.cast(pa.list_(pa.int64())), phrase_hashes(ids), counts]
            yield pa.record_batch(columns, ["ids", "hash", "f"])

    runs = texts.mapInArrow(spill, "partition long, ids binary, counts binary")
    runs = runs.repartitionById(n_tasks, (F.col("partition") % n_tasks).cast("int"))
    schema = "ids array<long>, hash long, f long"
    return runs.sortWithinPartitions("partition").mapInArrow(merge, schema)


def _with_phrase_text(
    phrases: DataFrame, prefixes: DataFrame, words: DataFrame
) -> DataFrame:
    """Add `lang` and the `phrase` text by joining on each phrase's prefix and last word."""
    keyed = phrases.selectExpr(
        "*", "slice(ids, 1, size(ids) - 1) head", "slice(ids, -1, 1) tail"
    )
    joined = keyed.join(
        prefixes.selectExpr("ids AS head", "lang", "phrase AS start"), "head"
    )
    joined = joined.join(words.selectExpr("ids AS tail", "phrase AS finish"), "tail")
    return joined.selectExpr(
        *phrases.columns, "lang", "concat(start, ' ', finish) AS phrase"
    )


class PhraseCounts(NamedTuple):
    """Phrase frequencies and total word counts per language.

    `phrases` has `lang`, `phrase`, `n_words` and the frequency `f`; `totals` has `lang` and `n`.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    limits: MemoryLimits = MemoryLimits(),
) -> PhraseCounts:
    """Count phrases of 1 to `max_words` words that occur at least `min_count` times per `lang`.

    Only A-Z are lowercased. Texts are split into segments at line breaks and `.,;:!?`, and segments
    into words at spaces and tabs. Phrases never span segments, and overlapping occurrences are all
    counted. A null `lang` becomes `und` and a null `text` is treated as empty. Duplicate rows are
    counted again, long texts are not truncated, and no other columns are read. Languages with no
    words are omitted from the totals.
    """
    require_positive(max_words=max_words, min_count=min_count)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    words = store(_count_words(texts, _WordIds(limits.id_bits)))
    totals = store(words.groupBy("lang").agg(F.sum("f").alias("n")))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    frequent, word_ids = _frequent_words(words, _WordIds(limits.id_bits), min_count)
    levels = [frequent]
    while len(levels) < max_words:
        next_level = store(
            _count_phrases(texts, levels, word_ids, n_words, min_count, limits)
        )
        levels.append(store(_with_phrase_text(next_level, levels[-1], frequent)))
    phrases = reduce(DataFrame.union, levels)
    return PhraseCounts(
        phrases.selectExpr("lang", "phrase", "size(ids) AS n_words", "f"), totals
    )


def _find_weakest_splits(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's count `a` and the `score`, `l` and `r` of its lowest-scoring split.

    Ties are broken by the earliest split point.
    """
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "f AS a",
        "k",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - n_words) AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"f AS {count_col}"
        )
        splits = splits.join(counts, ["lang", part_col])
    # With counts below 10^16, every product fits in the 38 digits of a decimal.
    a, left, right = (f"CAST({count_col} AS DECIMAL(16))" for count_col in "alr")
    score = F.expr(f"{SCORE_SCALE} * {a} * {a} div ({left} * {right}) AS score")
    weakest_split = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    scored = splits.groupBy("lang", "phrase", "a").agg(weakest_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return the multi-word phrases that are not nested in a longer phrase.

    A phrase is nested if a longer one containing it has at least `nested_percent` percent of its
    count. Counts never increase with length, so checking one-word extensions is sufficient.
    """
    parts = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    nested = phrases.where("n_words > 2").selectExpr(
        "lang", f"stack(2, {parts}) AS phrase", "f"
    )
    nested = nested.groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    joined = phrases.where("n_words > 1").join(nested, ["lang", "phrase"], "left")
    return joined.where(f"most IS NULL OR 100 * most < {nested_percent:d} * f").drop(
        "most"
    )


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    nested_percent: int = 50,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return the `top` collocations of 2 to `max_words` words for each language.

    `docs` is tokenised as in `count_phrases`. A phrase that occurs `a` times is split into two
    parts that occur `l` and `r` times. Its `score` is the minimum over all splits of
    floor(1,000,000 * a * a / (l * r)), with ties broken by the earliest split. A phrase is excluded
    if a longer frequent phrase containing it has at least `nested_percent` percent of its count.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (the language's word count) and `score`.
    Phrases are ranked by score, then count, then UTF-8 byte order. The result is empty if there are
    no frequent phrases, for example when the input is empty.
    """
    require_positive(top=top)
    phrases, totals = count_phrases(docs, max_words, min_count, limits)
    scored = store(
        _find_weakest_splits(phrases, _drop_nested_phrases(phrases, nested_percent))
    )
    ranked = with_position(
        scored, [F.desc("score"), F.desc("a"), "phrase"], "rank", ["lang"]
    )
    top_phrases = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
