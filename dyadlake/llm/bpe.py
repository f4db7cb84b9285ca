"""Byte-level BPE using Spark's higher-order functions, with the merge ranks as a literal map.

Merges never cross word boundaries, so only distinct words are encoded. The most frequent ones are
encoded once per corpus and broadcast. Every other word is encoded once per text, within that
text's partition. The texts themselves are never shuffled.

Encoding time is quadratic in word length, so long words are first split at offsets that no merge
crosses, and the parts are encoded as separate words; see `word_split.find_safe_split_offsets`.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.columns import compact_literal, nested_literal, let
from dyadlake.llm.hashing import iter_chunks
from dyadlake.llm.rows import pack_columns, unpack_columns
from dyadlake.llm.steps import store
from dyadlake.llm.word_split import Ranks, split_words

# Each token is packed into a cell: the rank of its merge with the next token in the high bits,
# and its own id in the low bits.
ID_BITS = 24
NO_TOKEN = 2**ID_BITS - 1
# Spark map lookups are linear scans, so the rank map is hashed into many small buckets.
RANK_BUCKETS = 32_749
MAX_SHARED_WORD_BYTES = 32

_SHARED_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def _pack_cell(ranks: Column, token: Column, next_token: Column) -> Column:
    pair = F.shiftleft(token, ID_BITS).bitwiseOR(next_token)
    rank = F.coalesce(
        ranks[(pair % RANK_BUCKETS).cast("int")][pair], F.lit(NO_TOKEN).cast("long")
    )
    return F.shiftleft(rank, ID_BITS).bitwiseOR(token)


def _pack_cells(ranks: Column, tokens: Column) -> Column:
    """Pack `tokens` into cells between two unmergeable sentinels. The last token pairs with null."""
    sentinel = F.array(F.lit(NO_TOKEN).cast("long"))
    padded = F.concat(sentinel, tokens, sentinel)
    return F.zip_with(
        padded, tokens, lambda token, next_token: _pack_cell(ranks, token, next_token)
    )


def _unpack_token(cell: Column) -> Column:
    return cell.bitwiseAND(NO_TOKEN)


def _unpack_tokens(cells: Column) -> Column:
    return F.transform(F.slice(cells, 2, F.size(cells) - 2), _unpack_token)


def _merge_leftmost_pair(ranks: Column, cells: Column, min_cell: Column) -> Column:
    """Merge the leftmost pair matching `min_cell`. Only the two adjacent pairs need a new rank."""
    merged_id = F.shiftright(min_cell, ID_BITS)

    def merge_at(right_index: Column) -> Column:
        next_token = _unpack_token(cells[right_index + 1])

        def update_cell(cell: Column, index: Column) -> Column:
            return (
                F.when((index >= right_index) | (index < right_index - 2), cell)
                .when(
                    index < right_index - 1,
                    _pack_cell(ranks, _unpack_token(cell), merged_id),
                )
                .otherwise(
                    let(next_token, lambda token: _pack_cell(ranks, merged_id, token))
                )
            )

        return F.transform(
            F.filter(cells, lambda _, index: index != right_index), update_cell
        )

    # `array_position` is 1-based, so its result is the 0-based index of the pair's right cell.
    return let(F.array_position(cells, min_cell).cast("int"), merge_at)


def _apply_next_merge(ranks: Column, cells: Column) -> Column:
    """Apply the lowest-ranked merge, or unpack the cells into token ids if no merge remains."""

    def merge_or_unpack(min_cell: Column) -> Column:
        is_finished = min_cell >= NO_TOKEN << ID_BITS
        return F.when(is_finished, _unpack_tokens(cells)).otherwise(
            _merge_leftmost_pair(ranks, cells, min_cell)
        )

    return F.when(cells[0] < NO_TOKEN, cells).otherwise(
        let(F.array_min(cells), merge_or_unpack)
    )


class BytePairEncoding:
    """A trained vocabulary: the bytes of each token, in rank order. A token's rank is its id."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(pieces)
        self.ids = {piece: rank for rank, piece in enumerate(self.pieces)}
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str) -> "BytePairEncoding":
        """Load a rank file with one Base64-encoded token and its 0-based rank per line."""
        with open(path, "rb") as lines:
            entries = {int(rank): token for token, rank in map(bytes.split, lines)}
        return cls([base64.b64decode(entries[rank]) for rank in range(len(entries))])

    def _rank_map(self) -> Column:
        """Build a bucketed map from each pair of token ids to the rank of their merged token."""
        buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
        for piece, rank in self.ids.items():
            for offset in range(1, len(piece)):
                if piece[:offset] in self.ids and piece[offset:] in self.ids:
                    pair = (
                        self.ids[piece[:offset]] << ID_BITS | self.ids[piece[offset:]]
                    )
                    buckets[pair % RANK_BUCKETS][pair] = rank
        return compact_literal(
            nested_literal(buckets, "array<map<string,long>>").cast(
                "array<map<long,long>>"
            )
        )

    def encode_words(self, words: Column) -> Column:
        """Encode an array of words, each a non-empty array of byte values, into arrays of ids."""
        byte_ids = nested_literal(
            [self.ids[bytes([byte])] for byte in range(256)], "array<long>"
        )

        def encode_word(ranks: Column, word: Column) -> Column:
            tokens = F.transform(word, lambda byte: byte_ids[byte])
            initial_cells = let(tokens, lambda token_ids: _pack_cells(ranks, token_ids))
            # A word has fewer merges than bytes, which leaves a final iteration to unpack the ids.
            return F.aggregate(
                word, initial_cells, lambda cells, _: _apply_next_merge(ranks, cells)
            )

        encoded = let(
            self._rank_map(),
            lambda ranks: F.transform(words, lambda w: encode_word(ranks, w)),
        )
        return encoded.cast("array<array<int>>")

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes, skipping unknown ids. Null input returns null."""
        encoded = [base64.b64encode(piece).decode() for piece in self.pieces]
        # `array_join` requires strings, and casting between string and binary preserves the bytes.
        pieces = compact_literal(
            nested_literal(encoded, "array<binary>").cast("array<string>")
        )
        return F.array_join(
            F.transform(token_ids, lambda i: F.get(pieces, i)), ""
        ).cast("binary")


def _valid_utf8_bytes() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary")


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _byte_values(words: pa.Array) -> pa.Array:
    end_offsets = np.cumsum(pc.binary_length(words).to_numpy())
    values = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return _to_list_array(np.append(0, end_offsets), values.astype(np.int32))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            split_words(chunk)[0] for chunk in iter_chunks(batch[0])
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _frequent_words(docs: DataFrame, max_words: int) -> DataFrame:
    """Return the short words above a frequency threshold chosen to keep at most `max_words`."""
    counts = docs.select(_valid_utf8_bytes()).mapInArrow(
        _count_words, "word binary, n long"
    )
    counts = counts.where(F.length("word") <= MAX_SHARED_WORD_BYTES)
    counts = store(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    frequency_bucket = F.floor(8 * F.log2("n"))
    threshold = n_words = 0
    for bucket, bucket_size in sorted(
        counts.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > max_words:
            threshold = bucket
            break
    return counts.where(frequency_bucket > threshold).select("word")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


def _decompress(payloads: Sequence[bytes]) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = (
        pa.ipc.open_stream(payload, options=options)
        .read_all()
        .cast(_SHARED_WORDS_SCHEMA)
        for payload in payloads
    )
    return pa.concat_tables(
        [_SHARED_WORDS_SCHEMA.empty_table(), *tables]
    ).combine_chunks()


def _encode_frequent_words(
    docs: DataFrame, encoding: BytePairEncoding, max_words: int
) -> list[bytes]:
    """Encode frequent words in Spark and collect `word` and `ids` as compressed Arrow batches."""
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    words = (
        _frequent_words(docs, max_words)
        .repartition(n_partitions)
        .sortWithinPartitions("word")
    )
    with_bytes = words.withColumn(
        "bytes", F.arrow_udf(_byte_values, "array<int>")("word")
    )
    encoded = store(
        with_bytes.select(
            "word", encoding.encode_words(F.array("bytes"))[0].alias("ids")
        )
    )
    return [
        payload
        for (payload,) in encoded.mapInArrow(_compress, "packed binary").collect()
    ]


def _look_up_shared_words(
    texts: pa.Array, shared_words: pa.Table, get_ranks: Callable[[], Ranks]
) -> pa.Array:
    """Return each text's `runs` of shared-word token ids and the distinct `rare` words between them.

    A rare word has an empty run, and its entry in `gaps` is its index in `rare` instead of null.
    """
    words, text_starts = zip(
        *(split_words(chunk, get_ranks) for chunk in iter_chunks(texts))
    )
    dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    distinct_words = dict_encoded.dictionary
    codes = dict_encoded.indices.to_numpy()
    matches = (
        pc.index_in(shared_words["word"], distinct_words)
        .fill_null(len(distinct_words))
        .to_numpy()
    )
    shared_indices = np.full(len(distinct_words) + 1, -1)
    shared_indices[matches] = np.arange(len(matches))
    ids = (
        shared_words["ids"]
        .take(pa.array(shared_indices[:-1], mask=shared_indices[:-1] < 0))
        .combine_chunks()
    )
    by_chunk = zip(
        np.split(codes, np.cumsum([len(chunk) for chunk in words])), text_starts
    )
    return pa.concat_arrays(
        [_runs_and_gaps(*chunk, distinct_words, ids) for chunk in by_chunk]
    )


def _runs_and_gaps(
    codes: np.ndarray, text_starts: np.ndarray, distinct_words: pa.Array, ids: pa.Array
) -> pa.Array:
    """Build the `_look_up_shared_words` result for one chunk of dictionary-encoded texts.

    `codes` indexes into `distinct_words` and their token `ids`, which are null for rare words.
    """
    token_ids = ids.take(codes)
    n_codes = len(distinct_words)
    gaps = np.flatnonzero(token_ids.is_null().to_numpy(zero_copy_only=False))
    text_indices = np.searchsorted(text_starts, gaps, side="right") - 1
    rare_keys, key_indices = np.unique(
        text_indices * n_codes + codes[gaps], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys, np.arange(len(text_starts)) * n_codes)
    run_starts = np.unique(np.concatenate([text_starts, gaps, gaps + 1]))
    run_offsets = np.searchsorted(run_starts, text_starts)
    rare_indices = np.full(len(run_starts) - 1, -1, np.int32)
    rare_indices[np.searchsorted(run_starts, gaps)] = (
        key_indices - rare_offsets[text_indices]
    )
    fields = {
        "runs": _to_list_array(
            run_offsets,
            _to_list_array(
                token_ids.offsets.to_numpy()[run_starts], token_ids.flatten()
            ),
        ),
        "gaps": _to_list_array(
            run_offsets, pa.array(rare_indices, mask=rare_indices < 0)
        ),
        "rare": _to_list_array(
            rare_offsets, _byte_values(distinct_words.take(rare_keys % max(n_codes, 1)))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def encode(
    docs: DataFrame, encoding: BytePairEncoding, max_shared_words: int = 1_000_000
) -> DataFrame:
    """Add `token_ids`, the BPE encoding of each full `text`, pre-tokenized with `SPLIT_PATTERN`.

    The lowest-ranked merge is applied first, leftmost on a tie. There are no special tokens.
    A null or empty text yields an empty array. At most `max_shared_words` words of up to 32 bytes
    are broadcast; this limit affects performance but not the result. Words of any length are
    encoded exactly, in near-linear time in their byte length.
    """
    shared_words = _encode_frequent_words(docs, encoding, max_shared_words)
    shared_words, pieces = map(
        docs.sparkSession.sparkContext.broadcast, (shared_words, encoding.pieces)
    )

    @F.arrow_udf("runs array<array<int>>, gaps array<int>, rare array<array<int>>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = _decompress(shared_words.value)
        get_ranks = cache(
            lambda: {piece: rank for rank, piece in enumerate(pieces.value)}
        )
        return (
            _look_up_shared_words(texts, lookup_table, get_ranks) for texts in batches
        )

    def fill_gaps(rare_ids: Column) -> Column:
        return F.zip_with(
            "found.runs", "found.gaps", lambda run, gap: F.coalesce(rare_ids[gap], run)
        )

    token_ids = F.flatten(let(encoding.encode_words(F.col("found.rare")), fill_gaps))
    return unpack_columns(
        pack_columns(docs, look_up(_valid_utf8_bytes()).alias("found")),
        {"token_ids": token_ids},
    )
