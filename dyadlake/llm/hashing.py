"""NumPy kernels for hashing the words, characters and bytes of a text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

SLICE_CHARS = 2**16
CHUNK_BYTES = 2**22

_IS_WORD_CHAR = np.array([chr(code).isalpha() for code in range(128)] + [True])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values * MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return an order-sensitive hash of each k-gram. Requires at least `k` input values."""
    count = len(hashes) - k + 1
    grams = hashes[:count]
    for offset in range(1, k):
        grams = mix64(grams)
        grams += hashes[offset : offset + count]
    return grams


def subword_hashes(data: bytes, sizes: range) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of the character n-grams in each word, including word boundaries.

    Words are lowercased runs of ASCII letters and non-ASCII characters. `sizes` must start at 2
    or more. Long texts are processed in slices that overlap just enough to cover every n-gram.
    """
    text = f" {data.decode(errors='replace').lower()} "
    for start in range(0, len(text), SLICE_CHARS):
        text_slice = text[start : start + SLICE_CHARS + sizes[-1] - 1]
        code_points = np.frombuffer(text_slice.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
        chars = np.where(in_word, code_points, ord(" ")).view(np.uint64)
        grams = chars[:SLICE_CHARS] * GOLDEN_RATIO_64
        mask = in_word[:-1] | in_word[1:]
        hashes = []
        for size in range(2, sizes.stop):
            last = chars[size - 1 : size - 1 + len(grams)]
            grams = (grams[: len(last)] + last) * GOLDEN_RATIO_64
            mask = mask[: len(last)]
            if size in sizes:
                hashes.append(grams.compress(mask))
            mask = mask & in_word[size - 1 : size - 1 + len(last)]
        yield np.concatenate(hashes).view(np.int64)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the top `bits` bits of each hash as a bucket index."""
    return (hashes.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order."""
    ordered = np.sort(hashes)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split non-null `texts` into one or more consecutive chunks of about `CHUNK_BYTES` each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1),
        len(texts),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop]
