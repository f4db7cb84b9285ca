"""Bronze layer: raw, append-only data. Each run is added to a table atomically and never rewritten."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadlake import schemas
from dyadlake.concurrency import parallel_for_each, run_concurrently
from dyadlake.functions.literals import is_one_of
from dyadlake.operators.calls import parse_decision_lines
from dyadlake.operators.schedule import validate_requests
from dyadlake.operators.scoring import score_moves
from dyadlake.operators.skew import run_sizes, filter_by_run_condition
from dyadlake.schemas import MATCH_KEYS
from dyadlake.settings import max_group_rows
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable, make_run_reader
from dyadlake.sources.drafts import (
    COMMITS,
    STAGING_BATCH_ID,
    Draft,
    TransactionalTables,
)
from dyadlake.sources.run_folders import Archive
from dyadlake.sources.scratch import materialize

MATCHES_PER_CHUNK = 64

# Each JSON line starts with `match_id`, so readers can skip a line without parsing all of it.
_COMMON_LOG_FIELDS = "match_id BIGINT"
_CALL_LOG_SCHEMA = f"{_COMMON_LOG_FIELDS}, call_seq BIGINT, {schemas.DECISION_FIELDS}, called_at TIMESTAMP"

# The two large tables, which are partitioned by run.
_LOG_TABLES = ("rounds", "llm_raw")
_TABLE_SCHEMAS = {
    "manifests": schemas.MANIFESTS,
    "rounds": schemas.ROUNDS,
    "llm_raw": f"run_id STRING, {_CALL_LOG_SCHEMA}",
    "files": "path STRING, run_id STRING, n_rows BIGINT",
    "requests": schemas.VALIDATED_REQUESTS,
    "decisions": schemas.DECISIONS,
    "quarantine/rounds": schemas.ROUNDS,
    "quarantine/llm_raw": schemas.CALLS,
    "quarantine/moves": f"{schemas.MOVES}, reason STRING",
    "quarantine/decision_lines": f"{schemas.DECISION_LINES}, status STRING",
    "quarantine/files": "path STRING, reason STRING",
    COMMITS: """
        run_id STRING, table_name STRING, delivery INT, n_rows BIGINT, n_matches BIGINT,
        largest_match BIGINT""",
}
_WRITE_COUNTS_SCHEMA = "run_id STRING, n_written BIGINT, table_name STRING"


class IngestResult(NamedTuple):
    """Summary of one ingestion.

    `batch` is the committed batch, or the latest existing one (0 if none) if nothing was written.
    `receipts` has one row per input run with its `status` ('stored', 'quarantined' or 'skipped')
    and the `rounds_written` and `calls_written` counts reported by the write tasks.
    """

    batch: int
    n_stored_runs: int
    n_quarantined_runs: int
    receipts: DataFrame


class _PendingWrite(NamedTuple):
    """Rows to write to `table` after an optional `prepare` transform.

    Rows whose run has no manifest are routed to `quarantine` instead.
    """

    rows: DataFrame
    table: str
    quarantine: str
    prepare: Callable[[DataFrame], DataFrame] | None = None


class Bronze:
    """The raw data layer stored under `root`.

    All tables written by an ingestion share a batch number and become visible atomically when that
    batch is written to `commits`. There is one commit record per run and table that received rows,
    so a run's manifest, rounds and calls can be ingested separately.

    Concurrent writers are supported; see `sources.drafts`. If another writer commits some of the
    same runs first, the ingestion retries with the remaining runs and reuses their staged
    partitions. Writers with disjoint runs do not rewrite any data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.tables = {
            table_name: BatchTable(
                spark,
                f"{root}/{table_name}",
                schema,
                format="json" if table_name == "llm_raw" else "parquet",
                partition="run_id" if table_name in _LOG_TABLES else None,
            )
            for table_name, schema in _TABLE_SCHEMAS.items()
        }
        self._commits, self._shared = self.tables[COMMITS], TransactionalTables(
            root, self.tables
        )

    def read(self, table_name: str) -> DataFrame:
        """A table by its folder name, such as 'manifests' or 'quarantine/moves'."""
        table = self.tables[table_name]
        return table.read(table.batches(up_to=self.last_batch())).drop(BATCH_COLUMN)

    def read_runs(self, table_name: str, runs: DataFrame) -> DataFrame:
        """Read 'rounds' or 'llm_raw' for the given runs, scanning only their partitions."""
        return make_run_reader(self.runs(table_name), runs)(
            self.tables[table_name]
        ).drop(BATCH_COLUMN)

    def read_matches(
        self,
        table_name: str,
        run_ids: Sequence[str] | None = None,
        match_ids: Sequence[int] | None = None,
        *,
        also_in: str | None = None,
    ) -> DataFrame:
        """Read 'rounds' or 'llm_raw' for the given runs and matches (all of them by default).

        Only the selected runs' partitions are scanned, and only the selected matches' JSON lines
        are fully parsed. If `also_in` is set, a run must also have rows in that table.
        """
        if run_ids is None and match_ids is None and also_in is None:
            return self.read(table_name)
        table = self.tables[table_name]
        commits_df = self.runs(table_name)
        runs = (
            commits_df
            if run_ids is None
            else commits_df.where(is_one_of("run_id", run_ids))
        )
        if also_in:
            runs = runs.join(self.runs(also_in), "run_id", "left_semi")
        reader = make_run_reader(commits_df, runs)
        match_filter = (
            F.lit(True)
            if match_ids is None
            else F.col("match_id").isin(list(match_ids))
        )
        if table.format != "json":
            return reader(table).where(match_filter).drop(BATCH_COLUMN)
        lines_df = reader(
            replace(table, schema="run_id STRING, value STRING", format="text")
        )
        parsed_prefix = F.from_json(
            F.concat(F.substring_index("value", ",", 1), F.lit("}")), _COMMON_LOG_FIELDS
        )
        parsed_call = F.from_json("value", _CALL_LOG_SCHEMA, table.options).alias(
            "call"
        )
        filtered_df = lines_df.withColumn("match_id", parsed_prefix["match_id"]).where(
            match_filter
        )
        return filtered_df.select("run_id", parsed_call).select("run_id", "call.*")

    def records(self) -> DataFrame:
        """Return one commit record per run and `table_name`, with its `delivery`, `batch` and sizes.

        `n_rows` and `n_matches` count the rows and matches written. `largest_match` is an upper
        bound on the number of rows per match.
        """
        return self._commits.read().withColumn(
            "delivery", F.expr("int(nvl(delivery, batch))")
        )

    def runs(self, table_name: str = "manifests") -> DataFrame:
        """Return the commit records of the runs that have rows in the given table."""
        return (
            self.records().where(F.col("table_name") == table_name).drop("table_name")
        )

    def last_batch(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        return self._commits.next_batch() - 1

    def ingest(
        self,
        manifests: DataFrame | None = None,
        rounds: DataFrame | None = None,
        calls: DataFrame | None = None,
        *,
        require_manifest: bool = True,
        delivery: int | None = None,
    ) -> IngestResult:
        """Ingest each run's manifest, rounds and calls unchanged, skipping any already stored.

        Runs with no manifest in either the input or the lake are quarantined unless
        `require_manifest` is false. `delivery` is an id to record with the commit and defaults to
        the batch number.
        """
        return self._deliver(
            _build_pending_writes(manifests, rounds, calls), require_manifest, delivery
        )

    def ingest_moves(
        self,
        manifests: DataFrame,
        moves: DataFrame,
        calls: DataFrame | None = None,
        *,
        delivery: int | None = None,
    ) -> IngestResult:
        """Score and ingest an unscored move log, for runs with no stored rounds. See `ingest`.

        Moves missing a round number or a manifest are quarantined with the corresponding reason.
        """

        def add_scores(df: DataFrame) -> DataFrame:
            existing_df = self.read("manifests")
            new_df = schemas.conform_to_schema(manifests, schemas.MANIFESTS).join(
                existing_df, "run_id", "left_anti"
            )
            return score_moves(df, existing_df.unionByName(new_df))

        labelled_df = moves.withColumn("reason", F.lit("no_manifest"))
        quarantine_table = "quarantine/moves"
        valid_df = labelled_df.where("round IS NOT NULL")
        missing_round_df = labelled_df.where("round IS NULL")
        no_round_reason = {"reason": F.lit("no_round")}
        pending_writes = [
            _PendingWrite(valid_df, "rounds", quarantine_table, add_scores),
            _PendingWrite(
                missing_round_df,
                quarantine_table,
                quarantine_table,
                lambda df: df.withColumns(no_round_reason),
            ),
        ]
        logged_runs_df = moves.select("run_id")
        if calls is not None:
            pending_writes.append(_PendingWrite(calls, "llm_raw", "quarantine/llm_raw"))
            logged_runs_df = logged_runs_df.union(calls.select("run_id"))
        pending_writes.append(
            _build_manifest_write(
                manifests.join(logged_runs_df.distinct(), "run_id", "left_semi")
            )
        )
        return self._deliver(pending_writes, True, delivery)

    def import_archive(self, archive: Archive) -> IngestResult:
        """Ingest an archive's complete runs and record per-file row counts in the 'files' table.

        Other files are quarantined once per path and reason. Invalid lines are also quarantined.
        An incomplete run is ingested by the first later import that finds all its files intact.
        """

        def build_audit_tables(stored_df: DataFrame) -> dict[str, DataFrame]:
            rejected_df = archive.files.where("reason IS NOT NULL")
            lines_table = "quarantine/decision_lines"
            line_keys = ["run_id", "line_seq"]
            return {
                "files": archive.files.join(
                    stored_df, ["run_id", "table_name"], "left_semi"
                ),
                "quarantine/files": self._unseen(
                    rejected_df, ["path", "reason"], "quarantine/files"
                ),
                lines_table: self._unseen(archive.bad_lines, line_keys, lines_table),
            }

        return self._deliver(
            _build_pending_writes(*archive[:3]), True, None, build_audit_tables
        )

    def account_for(self, archive: Archive, delivery: IngestResult) -> DataFrame:
        """Report each archive file's ingestion status in `delivery` and its `n_rows` in the lake.

        `status` is 'unrecognised', 'unreadable', 'held' (the run is incomplete), 'stored', or
        'kept' (the run was already in the lake).
        """
        status = F.expr("""
            CASE WHEN reason IN ('unrecognised', 'unreadable') THEN reason
                 WHEN reason IS NOT NULL THEN 'held'
                 WHEN status = 'stored' THEN status ELSE 'kept' END AS status""")
        n_rows = F.expr("IF(reason IS NULL, zeroifnull(n_rows), 0) AS n_rows")
        files_df = archive.files.drop("n_rows").join(
            self.read("files").drop("run_id"), "path", "left"
        )
        with_status_df = files_df.join(delivery.receipts, "run_id", "left")
        return with_status_df.select("path", "run_id", status, n_rows)

    def register_manifests(self, manifests: DataFrame) -> None:
        """Store manifests before their rounds arrive, each with only its engine version's columns."""
        for draft in self._shared.attempts():
            new_df = self._unseen(
                schemas.conform_to_schema(manifests, schemas.MANIFESTS),
                "run_id",
                "manifests",
            )
            if new_df.isEmpty():
                return
            v1_df = new_df.where("engine_version = 1").drop(*schemas.ADDED_IN_VERSION_2)
            draft["manifests"].write(
                STAGING_BATCH_ID, new_df.where("engine_version != 1")
            )
            draft["manifests"].extend(STAGING_BATCH_ID, v1_df)
            if self._store(draft, {}):
                return

    def register_requests(self, requests: DataFrame, registry: DataFrame) -> None:
        """Validate new requests, storing every result and the manifests of accepted requests."""
        for draft in self._shared.attempts():
            new_df = self._unseen(requests, "request_id", "requests")
            validated_df = materialize(validate_requests(new_df, registry))
            if validated_df.isEmpty():
                return
            accepted_df = self._unseen(
                validated_df.where("status = 'accepted'"), "run_id", "manifests"
            )
            earliest_request = F.min_by(
                F.struct(*accepted_df.columns), "request_id"
            ).alias("manifest")
            manifests_df = (
                accepted_df.groupBy("run_id").agg(earliest_request).select("manifest.*")
            )
            if self._store(
                draft, {"requests": validated_df, "manifests": manifests_df}
            ):
                return

    def load_decision_lines(self, lines: DataFrame) -> None:
        """Parse new JSON lines into the 'decisions' table and quarantine the invalid ones."""
        quarantine_table = "quarantine/decision_lines"
        for draft in self._shared.attempts():
            new_df = self._unseen(lines, "line_seq", "decisions", quarantine_table)
            parsed_df = materialize(parse_decision_lines(new_df))
            valid_df = parsed_df.where("status = 'ok'")
            invalid_df = parsed_df.where("status != 'ok'")
            if parsed_df.isEmpty() or self._store(
                draft, {"decisions": valid_df, quarantine_table: invalid_df}
            ):
                return

    def _unseen(
        self, df: DataFrame, join_key: str | list[str], *table_names: str
    ) -> DataFrame:
        existing_keys_df = reduce(
            DataFrame.union, (self.read(name).select(join_key) for name in table_names)
        )
        return df.join(existing_keys_df, join_key, "left_anti")

    def _deliver(
        self,
        pending_writes: list[_PendingWrite],
        require_manifest: bool,
        delivery_id: int | None,
        build_audit_tables: Callable[
            [DataFrame], Mapping[str, DataFrame]
        ] = lambda stored_df: {},
    ) -> IngestResult:
        """Commit the new data in `pending_writes` along with any audit rows, retrying on conflict."""
        sizes_df = _compute_run_sizes(pending_writes)
        failed_attempt = None
        reusable_tables = [
            write.table
            for write in pending_writes
            if write.table in _LOG_TABLES and not write.prepare
        ]
        for draft in self._shared.attempts():
            routing_df = materialize(self._fates(sizes_df, require_manifest))
            table_dfs, n_stored, n_quarantined = _route_rows(pending_writes, routing_df)
            reused_counts = {}
            if failed_attempt:
                reused_counts = _reuse_staged_runs(
                    *failed_attempt,
                    draft,
                    table_dfs.keys() & reusable_tables,
                    routing_df,
                )
            audit_dfs = build_audit_tables(routing_df.where("fate = 'stored'"))
            audit_dfs = {name: df for name, df in audit_dfs.items() if not df.isEmpty()}
            if not table_dfs and not audit_dfs:
                return IngestResult(
                    draft.base,
                    0,
                    0,
                    _build_ingest_statuses(routing_df, self._commits.read([])),
                )

            commits_df = routing_df.where("fate != 'known'").withColumn(
                "delivery", F.lit(delivery_id)
            )
            unstaged_dfs = {
                name: df for name, df in table_dfs.items() if name not in reused_counts
            }
            write_counts_df = self._write(draft, unstaged_dfs | audit_dfs, n_stored)
            write_counts_df = reduce(
                DataFrame.union, reused_counts.values(), write_counts_df
            )
            with_counts_df = commits_df.join(
                write_counts_df, ["run_id", "table_name"], "left"
            )
            n_rows = F.coalesce("n_written", "n_rows")
            draft[COMMITS].write(
                STAGING_BATCH_ID, with_counts_df.withColumn("n_rows", n_rows)
            )
            # Audit rows have no commit records, so there is no way to detect whether a concurrent
            # writer has already written the same rows.
            is_conflict_free = (
                (lambda batch: False) if audit_dfs else partial(self._lacks, commits_df)
            )
            if batch := draft.commit(is_conflict_free, True):
                statuses_df = _build_ingest_statuses(
                    routing_df, self._commits.read([batch])
                )
                return IngestResult(batch, n_stored, n_quarantined, statuses_df)
            sizes_df = routing_df.select(sizes_df.columns)
            failed_attempt = (draft, write_counts_df)

    def _lacks(self, runs: DataFrame, batch: int) -> bool:
        """Return whether the batch contains none of the given runs."""
        return self._commits.read([batch]).join(runs, "run_id", "left_semi").isEmpty()

    def _fates(self, sizes_df: DataFrame, require_manifest: bool) -> DataFrame:
        """Return the sizes, target `table_name` and routing status for each pending write and run.

        The status column, `fate`, is 'known' if the rows are already in the lake, and otherwise
        'stored' or 'set_aside' (quarantined). `offer` is the index of the pending write.
        """
        incoming_df = sizes_df.withColumn("table_name", F.col("offered_to"))
        df = self._commits.read().select("run_id", "table_name")
        df = df.unionByName(incoming_df, allowMissingColumns=True)
        run_window = Window.partitionBy("run_id")
        table_col = F.col("table_name")
        existing_tables = F.collect_set(
            F.when(F.col("offer").isNull(), table_col)
        ).over(run_window)
        is_accepted = F.max(table_col == "manifests").over(run_window) | F.lit(
            not require_manifest
        )
        target_table = F.when(is_accepted, table_col).otherwise(F.col("quarantine"))
        status = F.when(
            F.arrays_overlap(existing_tables, F.array(table_col, target_table)), "known"
        )
        status = status.when(is_accepted, "stored").otherwise("set_aside")
        return df.withColumns({"fate": status, "table_name": target_table}).where(
            "offer IS NOT NULL"
        )

    def _write(
        self, draft: Draft, table_dfs: Mapping[str, DataFrame], n_runs: int = 0
    ) -> DataFrame:
        """Stage tables in a draft. Return `n_written` per `run_id` and `table_name` for log tables."""
        empty_counts_df = schemas.empty_dataframe(self._spark, _WRITE_COUNTS_SCHEMA)

        def write_table(name: str) -> DataFrame:
            if name not in _LOG_TABLES:
                draft[name].write(STAGING_BATCH_ID, table_dfs[name])
                return empty_counts_df
            counts_df = draft[name].write_counted(
                STAGING_BATCH_ID, _repartition_for_write(name, table_dfs[name]), n_runs
            )
            return counts_df.withColumn("table_name", F.lit(name))

        return reduce(
            DataFrame.union,
            run_concurrently(self._spark, write_table, table_dfs),
            empty_counts_df,
        )

    def _store(self, draft: Draft, table_dfs: Mapping[str, DataFrame]) -> int | None:
        """Try to commit a draft that has no rounds or calls, with one commit record per manifest."""
        self._write(draft, table_dfs)
        manifests_df = draft["manifests"].read()
        commits_df = manifests_df.selectExpr(
            "run_id", "'manifests' AS table_name", "1 AS n_rows"
        )
        empty_df = schemas.empty_dataframe(self._spark, _TABLE_SCHEMAS[COMMITS])
        draft[COMMITS].write(
            STAGING_BATCH_ID, empty_df.unionByName(commits_df, allowMissingColumns=True)
        )
        return draft.commit()


def _build_pending_writes(
    manifests: DataFrame | None, *logs: DataFrame | None
) -> list[_PendingWrite]:
    provided_logs = (
        (name, df) for name, df in zip(_LOG_TABLES, logs) if df is not None
    )
    pending_writes = [
        _PendingWrite(df, name, f"quarantine/{name}") for name, df in provided_logs
    ]
    return (
        pending_writes
        if manifests is None
        else [*pending_writes, _build_manifest_write(manifests)]
    )


def _build_manifest_write(manifests: DataFrame) -> _PendingWrite:
    """Build the manifest write, adding a null `match_id` so each is sized like a one-row log."""
    return _PendingWrite(
        manifests.withColumn("match_id", F.lit(None)), "manifests", "manifests"
    )


def _compute_run_sizes(pending_writes: list[_PendingWrite]) -> DataFrame:
    """Compute per-run sizes for each pending write.

    Rows are tagged with the write's index (`offer`), target (`offered_to`) and `quarantine` table.
    """

    def compute_sizes(index: int, write: _PendingWrite) -> DataFrame:
        labels = {
            "offer": index,
            "offered_to": write.table,
            "quarantine": write.quarantine,
        }
        return run_sizes(write.rows).withColumns(
            {k: F.lit(v) for k, v in labels.items()}
        )

    return reduce(DataFrame.union, starmap(compute_sizes, enumerate(pending_writes)))


def _reuse_staged_runs(
    failed_draft: Draft,
    write_counts_df: DataFrame,
    draft: Draft,
    table_names: Collection[str],
    routing_df: DataFrame,
) -> dict[str, DataFrame]:
    """Move the staged run partitions that are still needed to `draft`, then discard `failed_draft`.

    Returns the write counts of each table fully covered by reused partitions. If a table is missing
    a run whose manifest arrived after the failed attempt, the caller must rewrite that table.
    """
    reused_counts = {}
    for name in table_names:
        staged_df = write_counts_df.where(F.col("table_name") == name)
        pending_df = routing_df.where(
            (F.col("table_name") == name) & (F.col("fate") == "stored")
        )
        if pending_df.join(staged_df, "run_id", "left_anti").isEmpty():
            committed_runs = (
                staged_df.join(pending_df, "run_id", "left_anti")
                .select("run_id")
                .toLocalIterator()
            )
            parallel_for_each(
                partial(failed_draft[name].retire, STAGING_BATCH_ID),
                (row.run_id or "" for row in committed_runs),
            )
            draft.take_over(failed_draft, name)
            reused_counts[name] = staged_df.join(pending_df, "run_id", "left_semi")
    failed_draft.discard()
    return reused_counts


def _route_rows(
    pending_writes: list[_PendingWrite], routing_df: DataFrame
) -> tuple[dict[str, DataFrame], int, int]:
    """Return the rows to write to each table and the counts of stored and quarantined runs."""
    status_counts = routing_df.groupingSets(
        [["fate"], ["fate", "offer"]], "fate", "offer"
    )
    status_counts = status_counts.agg(F.count_distinct("run_id")).collect()
    run_counts = defaultdict(
        int,
        {(status, write_index): count for status, write_index, count in status_counts},
    )

    def filter_by_status(status: str, index: int) -> DataFrame:
        if sum(write_index == index for _, write_index, _ in status_counts) == 1:
            return pending_writes[index].rows
        runs = routing_df.where(F.col("offer") == index)
        return filter_by_run_condition(
            pending_writes[index].rows, runs, f"fate = '{status}'"
        )

    dfs_to_union = defaultdict(list)
    for index, write in enumerate(pending_writes):
        if run_counts["stored", index]:
            df = filter_by_status("stored", index)
            dfs_to_union[write.table].append(write.prepare(df) if write.prepare else df)
        if run_counts["set_aside", index]:
            dfs_to_union[write.quarantine].append(filter_by_status("set_aside", index))
    table_dfs = {
        name: reduce(DataFrame.unionByName, dfs) for name, dfs in dfs_to_union.items()
    }
    return table_dfs, run_counts["stored", None], run_counts["set_aside", None]


def _build_ingest_statuses(routing_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    combined_df = routing_df.select("run_id", "fate").unionByName(
        commits_df, allowMissingColumns=True
    )
    return combined_df.groupBy("run_id").agg(
        F.expr(
            """
            CASE WHEN bool_or(fate = 'stored') THEN 'stored'
                 WHEN bool_or(fate = 'set_aside') THEN 'quarantined' ELSE 'skipped' END status"""
        ),
        F.expr("sum(IF(table_name = 'rounds', n_rows, 0)) AS rounds_written"),
        F.expr("sum(IF(table_name = 'llm_raw', n_rows, 0)) AS calls_written"),
    )


def _repartition_for_write(table_name: str, df: DataFrame) -> DataFrame:
    """Repartition 'rounds' or 'llm_raw' so that each run is written to a few sorted files.

    A typical run's rounds stay in one partition. Runs with many matches or a very long match are
    split across tasks, and rebalancing splits any partition that is still too large. Calls are
    sorted globally, so a match's log stays in slot and round order even across file boundaries.
    """
    if table_name == "llm_raw":
        # The last sort key only serves as a salt, to avoid skew when a call has many duplicates.
        salted_df = df.withColumn("source", F.spark_partition_id())
        return salted_df.orderBy(*MATCH_KEYS, "slot", "round", "call_seq", "source")
    round_block = f"zeroifnull(round) div {max_group_rows(df.sparkSession)}"
    partition_key = F.expr(f"hash(match_id div {MATCHES_PER_CHUNK}, {round_block})")
    rebalanced_df = df.withColumn("piece", partition_key).hint(
        "rebalance", "run_id", "piece"
    )
    return rebalanced_df.sortWithinPartitions(*MATCH_KEYS, "round", "row_seq")
