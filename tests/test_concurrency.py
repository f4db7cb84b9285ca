"""Tests for threaded file system calls: concurrency, lazy iteration and error propagation."""

from itertools import count
from threading import Barrier

import pytest

from dyadlake.concurrency import (
    MAX_CONCURRENT_CALLS,
    MAX_QUEUED_CALLS,
    parallel_for_each,
)


def test_processes_each_item_exactly_once():
    seen, items = [], range(2 * MAX_QUEUED_CALLS + 1)
    parallel_for_each(seen.append, iter(items))
    assert sorted(seen) == list(items)


def test_calls_run_concurrently():
    barrier = Barrier(MAX_CONCURRENT_CALLS, timeout=30)
    parallel_for_each(lambda _: barrier.wait(), iter(range(MAX_CONCURRENT_CALLS)))
    assert not barrier.broken


def test_error_propagates_before_more_items_are_consumed():
    items = count()
    with pytest.raises(ZeroDivisionError):
        parallel_for_each(lambda item: 1 / item, items)
    assert next(items) == MAX_QUEUED_CALLS
