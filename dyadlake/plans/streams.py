"""Streaming jobs. Each processes all available input and returns its stored output table.

When rerun with the same `root`, a job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from dyadlake.lake import Lake
from dyadlake.operators.players import player_totals
from dyadlake.sources.inputs import read_table, stream_table
from dyadlake.sources.scratch import new_scratch_path
from dyadlake.streaming import enrichment, model_calls, moves


def _folder(spark: SparkSession, root: str | None, name: str) -> str:
    return f"{root or new_scratch_path(spark, 'lake')}/live/{name}"


def stream_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich each run whose manifest has arrived, and return per-player totals from Silver."""
    root = root or new_scratch_path(spark, "lake")
    silver = Lake(spark, root).silver
    enrichment.enrich_announced_runs(
        stream_table(spark, data_dir, "run_manifests"),
        lambda _: read_table(spark, data_dir, "match_rounds"),
        silver,
        checkpoint=_folder(spark, root, "silver/checkpoint"),
    ).awaitTermination()
    return player_totals(silver.scan())


def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return each live run's leaderboard."""
    move_stream = stream_table(spark, data_dir, "move_log")
    manifests = read_table(spark, data_dir, "run_manifests")
    leaderboard = moves.live_leaderboard(
        move_stream, manifests, _folder(spark, root, "leaderboard")
    )
    return leaderboard.catch_up().drop("n_cooperated")


def stream_forgiveness(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return each live player's forgiveness and retaliation metrics."""
    move_stream = stream_table(spark, data_dir, "move_log")
    forgiveness = moves.live_forgiveness(
        move_stream, _folder(spark, root, "forgiveness")
    )
    return forgiveness.catch_up().drop("n_moves")


def stream_match_progress(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return the progress of each live match."""
    move_stream = stream_table(spark, data_dir, "move_log")
    manifests = read_table(spark, data_dir, "run_manifests")
    return moves.live_match_progress(
        move_stream, manifests, _folder(spark, root, "progress")
    ).catch_up()


def stream_run_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group each live run's moves into sessions separated by inactivity gaps."""
    move_stream = stream_table(spark, data_dir, "move_log")
    return moves.live_run_sessions(
        move_stream, _folder(spark, root, "sessions")
    ).catch_up()


def stream_fallback_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count each model's calls per ten-minute window and flag windows where most fall back."""
    call_stream = stream_table(spark, data_dir, "llm_decisions")
    monitor = model_calls.live_fallback_monitor(
        call_stream, _folder(spark, root, "fallbacks")
    )
    return monitor.catch_up().drop("window_key")


def stream_reply_matching(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join each live model move to the trial replies received within ten minutes."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("move_log", "model_replies")
    )
    joined = model_calls.live_reply_matching(*streams, _folder(spark, root, "replies"))
    return joined.catch_up().drop("block")
