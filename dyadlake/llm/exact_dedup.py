"""Exact deduplication using stateful streaming.

Each input batch (a delivery) is written to a content store of Parquet files. A streaming query over
the store keeps one RocksDB state entry per digest, with no watermark: the id of its first row, that
row's locator (file and row index), and a count. A repeated digest only marks a candidate duplicate.
After a delivery is ingested, each candidate is compared in full with the first text for its digest,
which is fetched by locator. The results are persisted, so no candidate is compared twice.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.llm.bit_filter import may_match, without
from dyadlake.llm.rows import pack_columns, sortable_id, unpack_columns
from dyadlake.llm.steps import STEP_SETTINGS, session_settings, store
from dyadlake.settings import max_batch_bytes
from dyadlake.sources import folders
from dyadlake.sources.batches import BatchTable
from dyadlake.sources.scratch import new_scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The query stops once it has caught up, so executors need not keep their state stores open.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_LOCATOR_FIELD = "locator: STRUCT<delivery: INT, file: STRING, row: BIGINT>"
_STATE_SCHEMA = f"digest STRING, n_rows BIGINT, last_seen INT, first STRUCT<{_LOCATOR_FIELD}, doc_id: BIGINT>"
_PRIORITY_TYPE = f"STRUCT<rank: BIGINT, doc_id: BIGINT, {_LOCATOR_FIELD}>"
# `variant` is empty if the text equals the first text for its digest; otherwise it holds the text.
_DEDUP_RESULTS_SCHEMA = f"digest STRING, variant ARRAY<STRING>, claim {_PRIORITY_TYPE}"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # Single spaces need no replacement, and skipping them saves most of the work.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[ \t-\r][ \t-\r]+|[\t-\r]", " "
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash of `text` as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


def _with_locator_and_priority(content: DataFrame) -> DataFrame:
    """Add each row's `locator` and priority (`claim`). The lowest `claim` in a group is kept."""
    locator = F.expr(
        "struct(delivery, _metadata.file_name AS file, _metadata.row_index AS row)"
    )
    priority = F.struct(sortable_id().alias("rank"), "doc_id", locator.alias("locator"))
    return content.withColumns({"locator": locator, "claim": priority})


def _compare(candidates: DataFrame) -> DataFrame:
    """Add `variant`, which holds the text on a hash collision so it can be grouped by content."""
    originals = candidates.where("is_first").selectExpr("digest", "text AS original")
    variant = F.expr("IF(text = original, array(), array(text))")
    return candidates.join(originals, "digest").withColumn("variant", variant)


class ExactDeduplicator:
    """Incremental deduplicator that persists every ingested text under `root`.

    `digest` maps a normalised text to a string. Results do not depend on its collision resistance,
    but it must not change for a given `root`. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark, self.digest = spark, digest
        self.incoming, self.content, self.changes, self.checkpoint = (
            f"{root}/{name}"
            for name in ("incoming", "content", "changes", "checkpoint")
        )
        # Each batch id is the number of the last delivery that the batch covers.
        self.verdicts = BatchTable(spark, f"{root}/verdicts", _DEDUP_RESULTS_SCHEMA)

    def add(self, docs: DataFrame) -> None:
        """Append a delivery and update the state. Its columns must match earlier deliveries.

        The write is atomic: if it is interrupted, no rows are added.
        """
        digest = self.digest(normalise_whitespace(F.col("text"))).alias("digest")
        staging_path = f"{self.incoming}/{uuid.uuid4().hex}"
        pack_columns(docs, F.col("doc_id").cast("long"), digest).write.parquet(
            staging_path, compression="zstd"
        )
        folders.move(self.spark, staging_path, self._folder(self._last_delivery() + 1))
        self.catch_up()

    def catch_up(self) -> None:
        """Ingest and verify all pending deliveries. Call again to resume after an interruption."""
        last_verified = self.verdicts.next_batch() - 1
        last = self._last_delivery()
        if last_verified < last:
            self._stream()
            with session_settings(self.spark, STEP_SETTINGS):
                self.verdicts.write(last, _compare(self._new_hits(last_verified, last)))

    def _folder(self, delivery: int | str) -> str:
        return f"{self.content}/delivery={delivery}"

    def _last_delivery(self) -> int:
        return len(folders.glob_paths(self.spark, self._folder("*")))

    def _stream(self) -> None:
        """Update the state from new files. No text is read, and a task shuffles a digest once."""
        options = {
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": max_batch_bytes(self.spark),
        }
        reader = self.spark.readStream.schema(
            "doc_id long, digest string, delivery int"
        )
        by_digest = _with_locator_and_priority(
            reader.options(**options).parquet(self.content)
        ).groupBy("digest")
        state = by_digest.agg(
            F.count("*").alias("n_rows"),
            F.max("delivery").alias("last_seen"),
            F.min(F.struct("locator", "doc_id")).alias("first"),
        )
        writer = state.writeStream.outputMode("update").trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda df, _: df.write.parquet(self.changes, "append")
        )
        with session_settings(self.spark, STATE_SETTINGS):
            writer.start(checkpointLocation=self.checkpoint).awaitTermination()

    def _hit_since(self, delivery: int) -> DataFrame:
        """Return each `digest` repeated after `delivery`, with the locator of its `first` row.

        Counts never decrease and first locators never increase, so replaying changes is idempotent.
        """
        changes = self.spark.read.schema(_STATE_SCHEMA).parquet(self.changes)
        repeated = changes.where(
            (F.col("n_rows") > 1) & (F.col("last_seen") > delivery)
        )
        return repeated.groupBy("digest").agg(F.min("first.locator").alias("first"))

    def _new_hits(self, last_verified: int, last: int) -> DataFrame:
        """Load the candidates after `last_verified` and each digest's first row, with their texts.

        Earlier files are read only if they contain one of those first rows. Their names are
        collected to the driver, which already lists them for any scan of the content store.
        """
        repeated = store(self._hit_since(last_verified))
        paths = [
            self._folder(delivery) for delivery in range(last_verified + 1, last + 1)
        ]
        if last_verified:
            files = repeated.select("first.delivery", "first.file").distinct()
            earlier_files = files.where(F.col("delivery") <= last_verified).collect()
            paths += [
                f"{self._folder(delivery)}/{name}" for delivery, name in earlier_files
            ]
        content = _with_locator_and_priority(
            self.spark.read.option("basePath", self.content).parquet(*paths)
        )
        candidates = content.select("digest", "locator", "claim", "row.text")
        candidates = candidates.where(may_match(repeated, ["digest"])).join(
            repeated, "digest"
        )
        is_first = F.expr("locator = first")
        to_verify = candidates.where(
            is_first | (F.col("locator.delivery") > last_verified)
        )
        text = normalise_whitespace(F.col("text")).alias("text")
        return store(
            to_verify.select("digest", "claim", is_first.alias("is_first"), text)
        )

    def _verified_hits(self) -> DataFrame:
        """Return `locator`, `keeper` and `group_size` for rows with a non-unique digest."""
        self.catch_up()
        keys = ["digest", "variant"]
        batches = self.verdicts.batches()
        members = self.verdicts.read(batches).select(*keys, "claim")
        if len(batches) > 1:
            # A digest's first row is recorded again for every delivery that repeats the digest.
            members = store(members.distinct())
        groups = members.groupBy(*keys).agg(
            F.count("*").alias("group_size"), F.min("claim").alias("keeper")
        )
        joined = members.join(store(groups), keys)
        return store(joined.select("claim.locator", "keeper", "group_size"))

    def decisions(self) -> DataFrame:
        """Return all ingested rows with the columns described in `find_exact_duplicates`."""
        content = _with_locator_and_priority(self.spark.read.parquet(self.content))
        canonical = F.coalesce("keeper", "claim")
        new_columns = {
            "keep_id": canonical["doc_id"],
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": canonical["locator"] == F.col("locator"),
            "digest": F.col("digest"),
        }
        return unpack_columns(
            content.join(self._verified_hits(), "locator", "left"), new_columns
        )

    def kept(self) -> DataFrame:
        """Return the deduplicated rows unchanged.

        A late-arriving duplicate with a smaller id replaces the previously retained row.
        """
        content = _with_locator_and_priority(self.spark.read.parquet(self.content))
        duplicates = (
            self._verified_hits().where("locator != keeper.locator").select("locator")
        )
        return unpack_columns(
            without(content.select("locator", "row"), duplicates, ["locator"])
        )


def _deduplicate_single_batch(docs: DataFrame) -> ExactDeduplicator:
    deduplicator = ExactDeduplicator(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "exact-dedup")
    )
    deduplicator.add(docs)
    return deduplicator


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after `normalise_whitespace`, treating null as empty.

    Adds `keep_id` (the group's smallest `doc_id`; null only if all its ids are null), `group_size`,
    `kept` and the SHA-256 `digest` of the normalised text. Exactly one row per group is marked
    `kept`, even if its id or the entire row is duplicated.
    """
    return _deduplicate_single_batch(docs).decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    return _deduplicate_single_batch(docs).kept()
