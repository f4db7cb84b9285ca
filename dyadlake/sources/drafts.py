"""Optimistic concurrency control for independent writers appending batches to the same tables.

A writer first stages its output in a private draft. It then claims the next batch ID, which only
one writer can acquire, and the staged tables are renamed into place under that ID. Any writer that
finds an incomplete commit finishes the renames, so a failed writer cannot leave a stale lock.

A claim renames a directory to a path that must not exist yet. This is atomic on HDFS and POSIX file
systems. On object stores that implement rename as a copy, allow only one writer at a time.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from dyadlake.sources import folders
from dyadlake.sources.batches import BatchTable

COMMITS = "commits"
# Each staging table in a draft holds a single batch with this ID.
STAGING_BATCH_ID = 0

_OWNER_FILE = ".owner"


class TransactionalTables:
    """Tables under `root` that commit together. A batch is committed once the last table has it."""

    def __init__(self, root: str, tables: Mapping[str, BatchTable]) -> None:
        *_, self._decisive = tables.values()
        self.spark = self._decisive.spark
        self.root = root
        self.tables = tables

    def begin(self) -> "Draft":
        """Complete pending commits and start an empty draft on top. It may be left unused."""
        batch_id = self._decisive.next_batch()
        while owner := self.owner(batch_id):
            self.finish(batch_id, owner)
            batch_id += 1
        return Draft(self, batch_id - 1)

    def attempts(self) -> Iterator["Draft"]:
        """Yield new drafts indefinitely so that a writer can retry until its commit succeeds."""
        while True:
            yield self.begin()

    def drafted(self, draft_id: str, name: str) -> BatchTable:
        """Return the draft's staging table for `name`."""
        return replace(self.tables[name], path=f"{self.root}/drafts/{draft_id}/{name}")

    def owner(self, batch_id: int) -> str | None:
        """Return the ID of the draft that claimed `batch_id`, or None if it is unclaimed."""
        markers = folders.glob_paths(
            self.spark, f"{self.root}/claims/{batch_id}/*{_OWNER_FILE}"
        )
        return (
            markers[0].rpartition("/")[2].removesuffix(_OWNER_FILE) if markers else None
        )

    def claim(self, batch_id: int, draft_id: str) -> str:
        """Try to claim `batch_id` and return the ID of the draft that ends up owning it."""
        if not self.owner(batch_id):
            claim_dir = f"{self.root}/drafts/{draft_id}/{draft_id}-{batch_id}"
            folders.touch(self.spark, f"{claim_dir}/{draft_id}{_OWNER_FILE}")
            # A rename that loses the race fails, or nests under the winning claim and is ignored.
            with suppress(OSError):
                folders.move(self.spark, claim_dir, f"{self.root}/claims/{batch_id}")
        if owner := self.owner(batch_id):
            return owner
        raise OSError(f"Could not claim batch {batch_id} under {self.root}")

    def finish(self, batch_id: int, draft_id: str) -> None:
        """Move a claimed draft's staged tables into place, in order. Safe to call concurrently."""
        for name, table in self.tables.items():
            staging_dir = self.drafted(draft_id, name).folder(STAGING_BATCH_ID)
            folders.move_if_present(self.spark, staging_dir, table.folder(batch_id))


class Draft:
    """A staged attempt to commit a batch. `base` is the latest batch ID when the draft began."""

    def __init__(self, tables: TransactionalTables, base_batch_id: int) -> None:
        self._shared, self.base = tables, base_batch_id
        self._id = f"{int(time.time())}-{uuid.uuid4().hex}"

    def __getitem__(self, name: str) -> BatchTable:
        return self._shared.drafted(self._id, name)

    def commit(
        self,
        can_rebase: Callable[[int], bool] = lambda batch_id: False,
        keep: bool = False,
    ) -> int | None:
        """Commit the draft and return its batch ID, or discard it and return None on conflict.

        If another writer commits first, `can_rebase` decides whether the draft is still valid on
        top of that batch. If `keep` is set, a rejected draft is retained so the caller can reuse
        its data before calling `discard`.
        """
        tables = self._shared
        for batch_id in count(self.base + 1):
            owner = tables.claim(batch_id, self._id)
            tables.finish(batch_id, owner)
            if owner == self._id:
                self.discard()
                return batch_id
            if not can_rebase(batch_id):
                if not keep:
                    self.discard()
                return None

    def take_over(self, rejected: "Draft", name: str) -> None:
        """Move a staged table from the same writer's `rejected` draft into this one."""
        folders.move(
            self._shared.spark,
            rejected[name].folder(STAGING_BATCH_ID),
            self[name].folder(STAGING_BATCH_ID),
        )

    def discard(self) -> None:
        """Delete the draft's staging directory and any remaining contents."""
        tables = self._shared
        fs, staging_dir = folders.resolve(
            tables.spark, f"{tables.root}/drafts/{self._id}"
        )
        fs.delete(staging_dir, True)


def append(table: BatchTable, df: DataFrame) -> int:
    """Append `df` as the next batch and return its ID.

    The table must be the only one in its parent directory.
    """
    root, _, name = table.path.rpartition("/")
    draft = TransactionalTables(root, {name: table}).begin()
    draft[name].write(STAGING_BATCH_ID, df)
    return draft.commit(lambda batch_id: True)


def find_stale_staging_dirs(
    spark: SparkSession, root_glob: str, min_age_seconds: float
) -> list[str]:
    """List unclaimed draft directories under `root_glob` at least `min_age_seconds` old."""

    def is_stale(staging_dir: str) -> bool:
        root, _, draft_id = staging_dir.rpartition("/drafts/")
        is_expired = time.time() - int(draft_id.partition("-")[0]) >= min_age_seconds
        return is_expired and not folders.glob_paths(
            spark, f"{root}/claims/*/{draft_id}{_OWNER_FILE}"
        )

    return list(filter(is_stale, folders.glob_paths(spark, f"{root_glob}/drafts/*")))
