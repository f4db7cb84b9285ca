"""Vectorised pre-tokenization of Arrow text arrays into words for byte-level BPE."""

import heapq
from array import array
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import regex

# Words are defined as matches of this pattern. `split_words` finds them using character classes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

LONG_WORD_BYTES = 96
PART_BYTES = 16

Ranks = Mapping[bytes, int]

_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)", regex.DOTALL)
_WHITESPACE = 1
_ASCII_CLASSES = bytes(
    _CHAR_CLASS_PATTERN.match(chr(code)).lastindex for code in range(256)
)


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return the character class of each byte: whitespace, letter, number or other."""
    raw = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(raw > 127)
    chars = raw[non_ascii].tobytes().decode().encode("utf-32-le")
    codes, inverse = np.unique(np.frombuffer(chars, np.uint32), return_inverse=True)
    code_classes = np.array(
        [_CHAR_CLASS_PATTERN.match(chr(code)).lastindex for code in codes], np.uint8
    )
    classes[non_ascii] = code_classes[inverse][np.cumsum(raw[non_ascii] >= 0xC0) - 1]
    return classes


def _word_starts(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in concatenated texts, plus the final end offset."""
    raw = np.frombuffer(data, np.uint8)
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(raw) + 1, bool)
    is_text_start[text_starts] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is split off, but a space attaches to the word.
    is_whitespace = classes == _WHITESPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_word_start[1:-1] &= ~(is_last_whitespace & (raw[:-1] == ord(" ")))
    is_word_start[:-2] |= is_last_whitespace & (raw[:-1] < 128)
    multibyte_ends = np.flatnonzero(is_last_whitespace & (raw[:-1] > 127))
    is_word_start[multibyte_ends - 1 - (raw[multibyte_ends - 1] < 0xC0)] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (raw == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[raw[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


def find_safe_split_offsets(word: bytes, ranks: Ranks) -> np.ndarray:
    """Find offsets, about `PART_BYTES` apart, that split a word without changing its tokens.

    Applies BPE merges from a min-heap to find the token boundaries that remain after all merges.
    """
    size = len(word)
    next_start = array("i", range(1, size + 2))
    prev_start = array("i", range(-1, size))

    def get_merge_key(start: int) -> int | None:
        """Pack the rank of merging the token at `start` with the next, and `start`, into an int."""
        if start < 0 or not 0 < next_start[start] < size:
            return None
        rank = ranks.get(word[start : next_start[next_start[start]]])
        return None if rank is None else rank * size + start

    merge_heap = sorted(
        key for key in map(get_merge_key, range(size)) if key is not None
    )
    while merge_heap:
        key = heapq.heappop(merge_heap)
        if key == get_merge_key(start := key % size):
            removed = next_start[start]
            next_start[start], prev_start[next_start[removed]] = (
                next_start[removed],
                start,
            )
            next_start[removed] = 0
            for new_key in (get_merge_key(prev_start[start]), get_merge_key(start)):
                if new_key is not None:
                    heapq.heappush(merge_heap, new_key)
    boundaries = np.flatnonzero(np.frombuffer(next_start, np.int32)[:size])
    return boundaries[1:][np.diff(boundaries // PART_BYTES) > 0]


def split_words(
    texts: pa.Array, get_ranks: Callable[[], Ranks] | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null, valid UTF-8 texts. Return a flat word array and each text's offset in it.

    The words are a zero-copy view of the texts. If `get_ranks` is given to supply a vocabulary's
    merge ranks, words longer than `LONG_WORD_BYTES` are split further at token boundaries.
    """
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data, text_starts = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    starts = _word_starts(data.to_pybytes(), text_starts).astype(np.int32)
    if get_ranks and len(
        long_indices := np.flatnonzero(np.diff(starts) > LONG_WORD_BYTES)
    ):
        spans = zip(starts[long_indices].tolist(), starts[long_indices + 1].tolist())
        splits = (
            a + find_safe_split_offsets(data[a:b].to_pybytes(), get_ranks())
            for a, b in spans
        )
        starts = np.sort(np.concatenate([starts, *splits], dtype=np.int32))
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), data]
    )
    return words, np.searchsorted(starts, text_starts)
