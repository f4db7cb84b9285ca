"""Jobs that write to a lake, then read the stored data back and report on it."""

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.concurrency import run_concurrently
from dyadlake.functions.measures import fraction_where, sums
from dyadlake.lake import Lake, repair
from dyadlake.lake.gold import TOTALS_TABLE
from dyadlake.operators import reconciliation
from dyadlake.operators.calls import with_line_numbers
from dyadlake.operators.curation import MAX_FALLBACK_RATE, judge_runs
from dyadlake.operators.enrichment import DEFAULT_WINDOW_SIZES, Sizes
from dyadlake.operators.positions import with_position
from dyadlake.operators.reconciliation import (
    finished_runs,
    pending_runs,
    with_run_facts,
)
from dyadlake.operators.skew import of_runs
from dyadlake.schemas import (
    DECISION_FIELDS,
    GOLD,
    MATCH_KEYS,
    SILVER_ROUNDS,
    column_types,
)
from dyadlake.sources import folders
from dyadlake.sources.inputs import read_table, read_tables
from dyadlake.sources.run_folders import Archive, archive_from_table, read_run_folders
from dyadlake.sources.scratch import materialize, new_scratch_path

# Backfills are ingested in batches so that an interruption loses at most one batch. Each batch
# contains the runs created before its cutoff, and a final batch loads the rest.
DEFAULT_CUTOFFS = ("2025-03-17T00:00:00Z",)

# Overlapping `created_at` ranges for two producers. None means unbounded on that side.
DEFAULT_PERIODS = ((None, "2025-03-21T00:00:00Z"), ("2025-03-10T00:00:00Z", None))

# The column of each Gold table whose sum serves as its control total.
CONTROL_COLUMNS = {
    "tournament_summary": "total_score",
    "matchup_matrix": "n_matches",
    "behavioral_drift": "n_observations",
    "forgiveness_index": "betrayal_responses",
    "run_catalog": "n_matches",
    "cross_run_summary": "total_score",
}

WINNERS_ACROSS_LAYERS_SQL = """
    WITH pairings AS (
        SELECT run_id, player_a, player_b, count(*) AS n_rows FROM bronze_rounds GROUP BY ALL
    ), raw AS (
        SELECT run_id, player, sum(n_rows) AS n_rows
        FROM pairings LATERAL VIEW explode(array_distinct(array(player_a, player_b))) AS player
        GROUP BY ALL
    ), enriched AS (
        SELECT run_id, player, count(*) AS n_rows, count_if(action = 'D') AS n_defections
        FROM silver_rounds GROUP BY ALL
    )
    SELECT run_id, player, seed, total_score, raw.n_rows AS bronze_rows,
           enriched.n_rows AS silver_rows, n_defections AS silver_defections
    FROM tournament_summary
    JOIN raw USING (run_id, player)
    JOIN enriched USING (run_id, player)
    LEFT JOIN bronze_manifests USING (run_id)
    WHERE rank = 1"""

RUN_OVERVIEW_SQL = """
    SELECT run_id, zeroifnull(n_raw) AS bronze_rows, zeroifnull(n_enriched) AS silver_rows,
           top_scorer, most_wins, most_forgiving
    FROM run_catalog
    LEFT JOIN (SELECT run_id, count(*) AS n_raw FROM bronze_rounds GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS n_enriched FROM silver_rounds GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, min((rank, player)).player AS top_scorer
               FROM cross_run_summary GROUP BY run_id) USING (run_id)
    LEFT JOIN (SELECT run_id, min((-wins, player)).player AS most_wins
               FROM tournament_summary GROUP BY run_id) USING (run_id)
    LEFT JOIN (SELECT run_id, min((-forgiveness_rate, player)).player AS most_forgiving
               FROM forgiveness_index WHERE forgiveness_rate IS NOT NULL
               GROUP BY run_id) USING (run_id)
    WHERE :run_id IS NULL OR run_id = :run_id"""

_RUN_TABLES = ("run_manifests", "match_rounds", "llm_decisions")
_PAYOFF_TOTAL = (
    "sum(bigint(zeroifnull(payoff_a)) + zeroifnull(payoff_b)) AS payoff_total"
)


def _open_lake(spark: SparkSession, root: str | None) -> Lake:
    return Lake(spark, root or new_scratch_path(spark, "lake"))


def _split_by_cutoffs(
    cutoffs: Sequence[str], manifests: DataFrame, *logs: DataFrame
) -> Iterator[tuple[DataFrame, ...]]:
    for cutoff in cutoffs:
        batch_manifests = manifests.where(
            F.col("created_at") < F.lit(cutoff).cast("timestamp")
        )
        yield batch_manifests, *(of_runs(log, batch_manifests) for log in logs)
    yield manifests, *logs


def _count_rows_per_run(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("run_id").agg(F.count("*").alias(name))


def _distinct_run_ids(log: DataFrame) -> DataFrame:
    return log.select("run_id").distinct()


def _short_runs(lake: Lake, max_rounds: int) -> DataFrame:
    return lake.bronze.read("manifests").where(F.col("n_rounds") <= max_rounds)


def _load_archive(
    spark: SparkSession, data_dir: str, null_is_empty: bool = False
) -> Archive:
    if folders.exists(spark, f"{data_dir}/archive_files.parquet"):
        return archive_from_table(
            read_table(spark, data_dir, "archive_files"), null_is_empty
        )
    return read_run_folders(spark, data_dir)


def register_runs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the submitted configurations and write a manifest for each accepted one."""
    bronze = _open_lake(spark, root).bronze
    bronze.register_requests(
        *read_tables(spark, data_dir, "run_requests", "strategy_registry")
    )
    return bronze.read("requests").drop("config_json")


def run_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each manifest in its engine version's schema and read them all back as one table."""
    bronze = _open_lake(spark, root).bronze
    bronze.register_manifests(read_table(spark, data_dir, "run_manifests"))
    return bronze.read("manifests")


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Ingest runs into Bronze in batches and return each run's stored counts and payoff total."""
    tables = read_tables(spark, data_dir, *_RUN_TABLES)
    bronze = _open_lake(spark, root).bronze
    for batch_number, batch in enumerate(_split_by_cutoffs(cutoffs, *tables), start=1):
        bronze.ingest(*batch, delivery=batch_number)

    payoff_total = F.expr(_PAYOFF_TOTAL)
    rounds_by_run = bronze.read("rounds").groupBy("run_id")
    run_stats = with_run_facts(
        bronze.runs().select("run_id", "delivery"),
        rounds_by_run.agg(
            F.count_distinct("match_id").alias("n_matches"),
            F.count("*").alias("n_rows"),
            payoff_total,
        ),
        _count_rows_per_run(bronze.read("llm_raw"), "n_llm_decisions"),
    )
    return run_stats.fillna(0).select(
        "run_id", "delivery", "n_matches", "n_rows", "n_llm_decisions", "payoff_total"
    )


def score_moves_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the live moves, add running totals and store them as Bronze rounds."""
    bronze = _open_lake(spark, root).bronze
    manifests, moves = read_tables(spark, data_dir, "run_manifests", "move_log")
    bronze.ingest_moves(manifests, moves)
    return bronze.read_runs("rounds", _distinct_run_ids(moves)).drop("row_seq")


def decision_log_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write deduplicated model calls as JSON lines and read the logs back with line numbers."""
    bronze = _open_lake(spark, root).bronze
    calls = read_table(spark, data_dir, "llm_decisions")
    bronze.ingest(calls=calls.distinct(), require_manifest=False)
    logs = with_line_numbers(
        materialize(bronze.read_runs("llm_raw", _distinct_run_ids(calls)).distinct())
    )
    return logs.select(
        "call_seq", *MATCH_KEYS, "line_no", *column_types(DECISION_FIELDS)
    )


def decision_log_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse raw JSON lines into typed decisions, quarantine invalid lines and return both."""
    bronze = _open_lake(spark, root).bronze
    bronze.load_decision_lines(read_table(spark, data_dir, "decision_lines"))
    valid = bronze.read("decisions").withColumn("status", F.lit("ok"))
    lines = valid.unionByName(
        bronze.read("quarantine/decision_lines"), allowMissingColumns=True
    )
    return lines.select(
        "line_seq", *MATCH_KEYS, "status", *column_types(DECISION_FIELDS)
    )


def silver_rounds(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rolling_window: int = DEFAULT_WINDOW_SIZES.rolling_window,
    bucket_size: int = DEFAULT_WINDOW_SIZES.bucket_size,
) -> DataFrame:
    """Enrich and store all pending runs, and return the stored Silver rows."""
    silver = _open_lake(spark, root).silver
    window_sizes = Sizes(rolling_window, bucket_size)
    silver.enrich_pending(read_table(spark, data_dir, "match_rounds"), window_sizes)
    return silver.read()


def silver_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich and summarise the runs not yet completed by an earlier attempt or in this lake."""
    rounds, attempts = read_tables(spark, data_dir, "match_rounds", "silver_attempts")
    silver = _open_lake(spark, root).silver
    pending = silver.pending(pending_runs(rounds, finished_runs(attempts)))
    silver.enrich(rounds, pending)

    silver_by_run = silver.read(pending).groupBy("run_id")
    return with_run_facts(
        with_position(pending, ["run_id"]),
        attempts.selectExpr("run_id", "true AS redone").distinct(),
        silver_by_run.agg(
            F.count("*").alias("n_rows"),
            F.count_if("forgave").alias("n_forgave"),
            F.count_if("retaliated").alias("n_retaliated"),
            F.avg("rolling_coop_rate").alias("mean_rolling_coop_rate"),
        ),
    ).fillna({"redone": False, "n_rows": 0, "n_forgave": 0, "n_retaliated": 0})


def silver_rebuild_short_runs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_rounds: int = 100,
    bucket_size: int = 10,
) -> DataFrame:
    """Rebuild short runs with smaller round buckets and return per-bucket stats for all runs."""
    rounds, manifests = read_tables(spark, data_dir, "match_rounds", "run_manifests")
    silver = _open_lake(spark, root).silver
    silver.enrich_pending(rounds)
    short_runs = manifests.where(F.col("n_rounds") <= max_rounds)
    silver.enrich(rounds, short_runs, Sizes(bucket_size=bucket_size))

    buckets = silver.read().groupBy("run_id", "round_bucket")
    rates = buckets.agg(
        F.count("*").alias("n_rows"),
        fraction_where(F.col("cooperated")).alias("coop_rate"),
    )
    bucket_stats = rates.join(silver.runs().select("run_id", "bucket_size"), "run_id")
    return bucket_stats.select(
        "run_id", "round_bucket", "bucket_size", "n_rows", "coop_rate"
    )


def gold_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich pending runs, fully rebuild Gold from Silver, and return its control totals."""
    rounds, manifests = read_tables(spark, data_dir, "match_rounds", "run_manifests")
    lake = _open_lake(spark, root)
    lake.bronze.register_manifests(manifests)
    lake.silver.enrich_pending(rounds)
    lake.publish_gold(in_full=True)

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        n_players_expr = (
            "count(DISTINCT player)" if "player" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count(DISTINCT run_id) AS n_runs",
            f"{n_players_expr} AS n_players",
            f"zeroifnull(sum({CONTROL_COLUMNS[name]})) AS control_total",
        )

    return reduce(
        DataFrame.union, starmap(compute_control_totals, lake.gold.read_all().items())
    )


def refresh_lake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Ingest runs in batches, refresh the lake after each, and summarise each run across layers."""
    tables = read_tables(spark, data_dir, "run_manifests", "match_rounds")
    lake = _open_lake(spark, root)
    for batch_number, batch in enumerate(_split_by_cutoffs(cutoffs, *tables), start=1):
        lake.bronze.ingest(*batch, delivery=batch_number)
        lake.refresh()

    leaderboards = lake.table("tournament_summary").groupBy("run_id")
    drift = lake.table("behavioral_drift").groupBy("run_id")
    count_columns = ["silver_rows", "n_players", "n_matchups", "n_drift_rows"]
    run_stats = with_run_facts(
        lake.bronze.runs().selectExpr("run_id", "delivery AS enriched_in"),
        _count_rows_per_run(lake.table("matchup_matrix"), "n_matchups"),
        drift.agg(
            F.sum("n_observations").alias("silver_rows"),
            F.count("*").alias("n_drift_rows"),
        ),
        leaderboards.agg(
            F.count("*").alias("n_players"),
            F.expr("sort_array(collect_list(IF(rank = 1, player, NULL))) AS winners"),
            F.max("total_score").alias("top_score"),
        ),
    )
    return run_stats.fillna(0, count_columns).selectExpr(
        "run_id",
        "enriched_in",
        *count_columns,
        "coalesce(winners, array()) AS winners",
        "top_score",
    )


def lake_sql(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    text: str = WINNERS_ACROSS_LAYERS_SQL,
) -> DataFrame:
    """Build all three layers and run SQL over them; by default, trace winners across layers."""
    lake = _open_lake(spark, root)
    manifests, rounds = read_tables(spark, data_dir, "run_manifests", "match_rounds")
    lake.bronze.ingest(manifests, rounds, require_manifest=False)
    lake.refresh(skip_gold=True)
    lake.publish_gold()
    return lake.sql(text)


def lake_load_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load scored rounds, then live moves and calls; report before and after enriching the latter.

    Use `Lake.load_report` to get the report for any lake without loading data.
    """
    table_names = ("run_manifests", "match_rounds", "move_log", "llm_decisions")
    manifests, rounds, moves, calls = read_tables(spark, data_dir, *table_names)
    lake = _open_lake(spark, root)
    lake.bronze.ingest(manifests, rounds, delivery=1)
    lake.refresh(skip_gold=True)
    lake.bronze.ingest_moves(manifests, moves, calls.distinct(), delivery=2)
    report_before = materialize(lake.load_report().selectExpr("1 AS report", "*"))
    lake.refresh(skip_gold=True)
    return report_before.union(lake.load_report().selectExpr("2 AS report", "*"))


def import_run_folders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import an archive with one folder per run and match, and return a per-match reconciliation.

    If `data_dir` is the archive itself, runs with an unreadable file are skipped. If it contains
    the `archive_files` table, a null list of rounds or lines is treated as an empty file.
    """
    archive = _load_archive(spark, data_dir, null_is_empty=True)
    bronze = _open_lake(spark, root).bronze
    bronze.import_archive(archive)
    imported = materialize(
        bronze.read("manifests").join(archive.manifests, "run_id", "left_semi")
    )
    logs = (bronze.read_runs(name, imported) for name in ("rounds", "llm_raw"))
    return reconciliation.match_accounts(imported, *logs)


def match_transcripts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_ids: Sequence[str] | None = None,
    match_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return per-round transcripts of model matches with both sides' prompts, replies and reasons.

    Reads from the lake at `data_dir`. Raw input tables are first ingested into the lake at `root`.
    """
    bronze = Lake(spark, data_dir).bronze
    if not bronze.last_batch():
        bronze = _open_lake(spark, root).bronze
        logs = read_tables(spark, data_dir, "match_rounds", "llm_decisions")
        bronze.ingest(None, *logs, require_manifest=False)
    rounds = bronze.read_matches("rounds", run_ids, match_ids, also_in="llm_raw")
    calls = bronze.read_matches("llm_raw", run_ids, match_ids)
    return reconciliation.match_transcripts(rounds, calls)


def serve_plain_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_rounds: int = 100,
    bucket_size: int = 10,
) -> DataFrame:
    """Return control totals for Silver and Gold read as plain Parquet, before and after a rebuild.

    Stage 1 loads the first batch. Stage 2 loads the rest and reduces the bucket size of short runs.
    """
    tables = read_tables(spark, data_dir, "run_manifests", "match_rounds")
    lake, (first_batch, final_batch) = _open_lake(spark, root), _split_by_cutoffs(
        DEFAULT_CUTOFFS, *tables
    )
    lake.bronze.ingest(*first_batch, delivery=1)
    lake.refresh()
    totals_before = materialize(_compute_file_control_totals(spark, lake, stage=1))

    lake.bronze.ingest(*final_batch, delivery=2)
    lake.refresh(skip_gold=True)
    lake.rebuild(_short_runs(lake, max_rounds), Sizes(bucket_size=bucket_size))
    lake.publish_gold()
    return totals_before.union(_compute_file_control_totals(spark, lake, stage=2))


def _compute_file_control_totals(
    spark: SparkSession, lake: Lake, stage: int
) -> DataFrame:
    """Compute per-run row counts and control totals from all Parquet files in each table's path."""
    bucket_columns = dict.fromkeys(
        ["silver_rounds", "behavioral_drift"], "round_bucket"
    )
    control_columns = CONTROL_COLUMNS | bucket_columns

    def read_control_values(name: str) -> DataFrame:
        path = lake.gold.location(name) if name in GOLD else lake.silver.location()
        reader = spark.read.schema(GOLD.get(name, SILVER_ROUNDS))
        paths = [path] if folders.exists(spark, path) else []
        with folders.limit_listing_parallelism(spark):
            df = reader.parquet(*paths, pathGlobFilter="*.parquet")
        return df.selectExpr(
            f"'{name}' table_name", "run_id", f"{control_columns[name]} control_total"
        )

    control_values = reduce(
        DataFrame.union, map(read_control_values, control_columns)
    ).withColumn("stage", F.lit(stage))
    grouped = control_values.groupBy("stage", "table_name", "run_id")
    return grouped.agg(F.count("*").alias("n_rows"), *sums("control_total"))


def concurrent_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    periods: Sequence[tuple[str | None, str | None]] = DEFAULT_PERIODS,
) -> DataFrame:
    """Load one lake from concurrent producers and reconcile their receipts with the stored data.

    Each producer submits the runs created in one of `periods` (start inclusive, end exclusive).
    """
    root = root or new_scratch_path(spark, "lake")

    def ingest_period(period: tuple[str | None, str | None]) -> DataFrame:
        manifests, *logs = read_tables(spark, data_dir, *_RUN_TABLES)
        start, end = (F.lit(bound).cast("timestamp") for bound in period)
        out_of_range = (F.col("created_at") < start) | (F.col("created_at") >= end)
        period_manifests = manifests.where(~out_of_range.eqNullSafe(True))
        return (
            Lake(spark, root)
            .bronze.ingest(
                period_manifests, *(of_runs(log, period_manifests) for log in logs)
            )
            .receipts
        )

    receipts_by_run = reduce(
        DataFrame.union, run_concurrently(spark, ingest_period, periods)
    ).groupBy("run_id")
    bronze = Lake(spark, root).bronze
    rounds_by_run = bronze.read("rounds").groupBy("run_id")
    run_stats = with_run_facts(
        receipts_by_run.agg(
            F.count("*").alias("n_offers"),
            F.expr("count_if(status = 'stored') AS n_stored"),
            *sums("rounds_written", "calls_written"),
        ),
        _count_rows_per_run(bronze.read("manifests"), "lake_manifests"),
        rounds_by_run.agg(F.count("*").alias("lake_rounds"), F.expr(_PAYOFF_TOTAL)),
        _count_rows_per_run(bronze.read("llm_raw"), "lake_calls"),
    )
    return run_stats.fillna(0).selectExpr("* EXCEPT (payoff_total)", "payoff_total")


def archive_recovery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the intact runs from a partially corrupt archive and report each file's status.

    Fix the 'unreadable' files and rerun with the same `root` to import the skipped runs.
    `data_dir` is either the archive itself or a directory containing the `archive_files` table.
    """
    archive = _load_archive(spark, data_dir)
    bronze = _open_lake(spark, root).bronze
    return bronze.account_for(archive, bronze.import_archive(archive))


def repair_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild runs in the lake at `data_dir` whose Silver or Gold is inconsistent with Bronze.

    Returns each run's discrepancies and post-repair row counts for Silver and the six Gold tables.
    """
    return repair.repair_lake(spark, data_dir).where(
        F.col("table_name") != TOTALS_TABLE
    )


def curate_lake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source_root: str | None = None,
    max_fallback_rate: float = MAX_FALLBACK_RATE,
) -> DataFrame:
    """Copy the runs eligible for comparison from the lake at `data_dir` to the lake at `root`.

    Returns each run's status (see `judge_runs`) and its row counts in the target lake. Raw input
    tables are first ingested into the lake at `source_root`.
    """
    source = Lake(spark, data_dir)
    target = _open_lake(spark, root)
    if not source.bronze.last_batch():
        source = _open_lake(spark, source_root)
        source.bronze.ingest(*read_tables(spark, data_dir, *_RUN_TABLES))
    tables = map(source.bronze.read, ("manifests", "rounds", "llm_raw"))
    run_statuses = materialize(judge_runs(*tables, max_fallback_rate))
    target.copy_runs(source, run_statuses.where("status = 'copied'"))

    count_columns = {
        "bronze_rounds": "bronze_rows",
        "bronze_llm_raw": "n_calls",
        "silver_rounds": "silver_rows",
        "tournament_summary": "n_players",
    }
    counts = (
        _count_rows_per_run(target.table(name), column)
        for name, column in count_columns.items()
    )
    return with_run_facts(run_statuses, *counts).fillna(0)


def reopen_lake(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
    run_id: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Ingest runs in batches and query the tables by name from a separate session after each batch.

    Tables are registered as `<database>.<table>`; the default database name is derived from `root`.
    The query returns an overview of all runs, or only of `run_id` if given.
    """
    root = root or new_scratch_path(spark, "lake")
    database = database or f"lake_{zlib.crc32(root.encode()):08x}"
    lake = Lake(spark, root)
    reader_session = None
    output_path = new_scratch_path(spark, "table")
    lake.names.register(database)
    tables = read_tables(spark, data_dir, "run_manifests", "match_rounds")
    for stage, batch in enumerate(_split_by_cutoffs(cutoffs, *tables), start=1):
        lake.bronze.ingest(*batch, delivery=stage)
        lake.refresh()
        reader_session = reader_session or folders.create_small_file_session(
            spark.newSession()
        )
        reader_session.catalog.setCurrentDatabase(database)
        overview = reader_session.sql(RUN_OVERVIEW_SQL, {"run_id": run_id})
        with folders.limit_listing_parallelism(reader_session):
            overview.selectExpr(f"{stage} AS stage", "*").write.parquet(
                output_path, mode="append"
            )
    return spark.read.parquet(output_path)


def check_changed_runs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_rounds: int = 100,
    bucket_size: int = 10,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the data quality results and the number of rows checked for each lake refresh.

    The lake is refreshed after each batch, again after rebuilding short runs with smaller buckets,
    and once more with no new data.
    """
    lake, reports = _open_lake(spark, root), []
    tables = read_tables(spark, data_dir, "run_manifests", "match_rounds")
    for batch_number, batch in enumerate(_split_by_cutoffs(cutoffs, *tables), start=1):
        lake.bronze.ingest(*batch, delivery=batch_number)
        reports.append(lake.refresh().checks)
    lake.rebuild(_short_runs(lake, max_rounds), Sizes(bucket_size=bucket_size))
    reports += [lake.refresh().checks, lake.refresh().checks]

    rows = [
        (refresh_number, *check)
        for refresh_number, checks in enumerate(reports, start=1)
        for check in checks
    ]
    return spark.createDataFrame(
        rows, f"refresh INT, {lake.checks.report().schema.toDDL()}"
    )
