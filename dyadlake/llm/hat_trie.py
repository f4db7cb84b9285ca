"""Vectorized, bounded-memory counting of word-id n-grams within a single task.

N-grams are stored in hash containers small enough to fit in the CPU cache. A trie node
range-partitions them by the next word id, with one container per range. An oversized container
bursts: its range is split, and any word that starts many n-grams gets its own node. Because the
ranges are ordered, sorting each container sorts the whole subtree. The structure follows Askitis
and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for Strings" (2007).
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dyadlake.llm.hashing import mix64

BURST_ENTRIES = 2**15


class Counts(NamedTuple):
    """Equal-length n-grams and their counts. `ids[k]` holds the unsigned word ids at position k."""

    ids: np.ndarray
    counts: np.ndarray

    def pick(self, indices: np.ndarray) -> "Counts":
        """Return the n-grams at the given indices."""
        return Counts(self.ids.take(indices, axis=1), self.counts.take(indices))

    def between(self, start: int, stop: int) -> "Counts":
        """Return the n-grams in the slice `[start:stop]`."""
        return Counts(self.ids[:, start:stop], self.counts[start:stop])


def phrase_hashes(ids: Iterable[np.ndarray]) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram. A unigram hashes to its word id."""
    return reduce(lambda acc, word_ids: mix64(mix64(acc) + word_ids), ids).view(
        np.int64
    )


def concatenate(parts: Iterable[Counts]) -> Counts:
    """Concatenate one or more `Counts`."""
    return Counts(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))


def _sort_phrases(ngrams: Counts) -> Counts:
    """Sort n-grams lexicographically by word id. NumPy's stable sort merges any presorted runs."""
    sort_keys = (
        ngrams.ids.T.astype(">u8", order="C").view(f"S{8 * len(ngrams.ids)}").ravel()
    )
    return ngrams.pick(sort_keys.argsort(kind="stable"))


def merge_runs(runs: Iterable[Counts]) -> Counts:
    """Merge sorted runs, summing counts per n-gram. At least one run must be non-empty."""
    ids, counts = _sort_phrases(concatenate(runs))
    group_starts = np.flatnonzero(
        np.append(True, (ids[:, 1:] != ids[:, :-1]).any(axis=0))
    )
    return Counts(ids.take(group_starts, axis=1), np.add.reduceat(counts, group_starts))


class HashContainer:
    """An open-addressing hash table mapping n-gram suffixes of `width` words to their counts."""

    def __init__(self, width: int):
        self._slots = Counts(np.zeros((width, 1), np.uint64), np.zeros(1, np.int64))
        self.size = 0

    def add(self, ngrams: Counts) -> None:
        """Add a batch of n-gram counts. The batch may contain duplicates."""
        min_slots = 3 * (self.size + len(ngrams.counts)) // 2
        if min_slots >= len(self._slots.counts):
            ngrams = concatenate([self._held(), ngrams])
            n_slots = 1 << min_slots.bit_length()
            ids = np.zeros((len(ngrams.ids), n_slots), np.uint64)
            self._slots = Counts(ids, np.zeros(n_slots, np.int64))
        ids, counts = self._slots
        slots = phrase_hashes([mix64(ngrams.ids[0]), *ngrams.ids[1:]])
        step = 0
        while len(slots):
            slots = (slots + step) & (len(counts) - 1)
            # When n-grams collide on an empty slot, the last write wins and the rest keep probing.
            empty = np.flatnonzero(counts.take(slots) == 0)
            ids[:, slots.take(empty)] = ngrams.ids.take(empty, axis=1)
            is_match = (ids.take(slots, axis=1) == ngrams.ids).all(axis=0)
            np.add.at(counts, slots, ngrams.counts * is_match)
            collisions = np.flatnonzero(~is_match)
            slots = slots.take(collisions)
            ngrams = ngrams.pick(collisions)
            step = step + 1
        self.size = int(np.count_nonzero(counts))

    def run(self) -> Counts:
        """Return the entries as a sorted run."""
        return _sort_phrases(self._held())

    def _held(self) -> Counts:
        return self._slots.pick(np.flatnonzero(self._slots.counts))


class TrieNode:
    """A node for n-grams that start with `prefix`, range-partitioned by the next word id.

    `children[i]` covers the ids from `starts[i]` up to the next start. A child `TrieNode` covers
    a single id and stores only the suffixes after that word.
    """

    def __init__(self, width: int, burst_entries: int, prefix: tuple[int, ...] = ()):
        self._width = width
        self._burst_entries = burst_entries
        self._prefix = prefix
        self.starts: list[int] = [0]
        self.children: list[HashContainer | TrieNode] = [HashContainer(width)]

    @property
    def size(self) -> int:
        """The number of distinct n-grams in this subtree."""
        return sum(child.size for child in self.children)

    def add(self, ngrams: Counts) -> None:
        """Partition a batch across the children and burst any containers that overflow."""
        ngrams = Counts(ngrams.ids[len(self._prefix) :], ngrams.counts)
        child_indices = np.array(self.starts[1:], np.uint64).searchsorted(
            ngrams.ids[0], "right"
        )
        order = child_indices.astype(np.min_scalar_type(len(self.starts))).argsort(
            kind="stable"
        )
        partitioned = ngrams.pick(order)
        offsets = np.append(
            0, np.cumsum(np.bincount(child_indices, minlength=len(self.starts)))
        )
        for index in np.flatnonzero(np.diff(offsets))[::-1]:
            child = self.children[index]
            child.add(partitioned.between(offsets[index], offsets[index + 1]))
            if isinstance(child, HashContainer) and child.size > self._burst_entries:
                self._burst(index)

    def _burst(self, index: int) -> None:
        """Split a container into half-full ones, giving a node to any word that would fill one."""
        run = self.children[index].run()
        target_size = self._burst_entries // 2 + 1
        word_ids, word_offsets, sizes = np.unique(
            run.ids[0], return_index=True, return_counts=True
        )
        hot_ids = word_ids[sizes > target_size].tolist()
        low, high = [*self.starts, 2**64][index : index + 2]
        splits = word_ids[1:][np.diff(word_offsets // target_size) > 0].tolist()
        starts = sorted(
            {low, *splits, *hot_ids, *(word_id + 1 for word_id in hot_ids)} - {high}
        )
        children = [
            (
                TrieNode(self._width - 1, self._burst_entries, (start,))
                if start in hot_ids
                else HashContainer(self._width)
            )
            for start in starts
        ]
        offsets = [
            *run.ids[0].searchsorted(np.array(starts, np.uint64)),
            len(run.counts),
        ]
        for child, bounds in zip(children, pairwise(offsets)):
            child.add(run.between(*bounds))
        self.starts[index : index + 1], self.children[index : index + 1] = (
            starts,
            children,
        )

    def run(self) -> Counts:
        """Return the subtree as a sorted run, with the prefix prepended to each entry."""
        ids, counts = concatenate(child.run() for child in self.children)
        prefix = (np.full(len(counts), word_id, np.uint64) for word_id in self._prefix)
        return Counts(np.vstack([*prefix, ids]), counts)

    def spill(self, entries_to_keep: int) -> Counts:
        """Evict the largest subtrees into a sorted run, leaving at most `entries_to_keep`."""
        sizes = np.array([child.size for child in self.children])
        size_order = sizes.argsort()
        spill_indices = np.sort(
            size_order[np.cumsum(sizes[size_order]) > entries_to_keep]
        )
        runs = []
        for index in spill_indices:
            runs.append(self.children[index].run())
            self.children[index] = HashContainer(self._width)
        return concatenate(runs)


def count_in_runs(
    batches: Iterable[np.ndarray],
    width: int,
    max_entries: int,
    burst_entries: int = BURST_ENTRIES,
) -> Iterator[Counts]:
    """Yield sorted runs of partial n-gram counts. Each batch has `width` rows of word ids.

    At most `max_entries` distinct n-grams are kept in memory between batches.
    """
    root = TrieNode(width, burst_entries)
    for ids in batches:
        root.add(Counts(ids, np.ones(ids.shape[1], np.int64)))
        if root.size > max_entries:
            yield root.spill(max_entries // 2)
    if root.size:
        yield root.spill(0)
