"""Run request validation and round-robin match scheduling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import CLASSIC_PAYOFFS, is_model_player, planned_rounds
from dyadlake.functions.literals import string_array
from dyadlake.functions.strict_json import has_json_types, with_json_object
from dyadlake.operators.skew import collect_bounded
from dyadlake.schemas import (
    ENGINE_VERSION,
    MANIFESTS,
    VALIDATED_REQUESTS,
    column_types,
    conform_to_schema,
)

# Default run settings, which a request can override. The default roster comes from the registry.
DEFAULT_SETTINGS = {
    "seed": 42,
    "n_rounds": 2000,
    "llm_n_rounds": 100,
    "ollama_model": "llama3.2:3b",
    "include_self_play": True,
    **CLASSIC_PAYOFFS._asdict(),
}


def validate_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per request with its `status` and, if 'accepted', the run's manifest.

    A request is rejected as 'bad_json', 'bad_type' or 'unknown_strategy', checked in that order.
    Unusual payoffs are a legitimate experiment and never cause a rejection.
    """
    entries = collect_bounded(
        registry.select("default_position", "strategy"), "The registry"
    )
    default_roster = sorted(
        entry for entry in entries if entry.default_position is not None
    )
    defaults = {
        **DEFAULT_SETTINGS,
        "strategies": [entry.strategy for entry in default_roster],
    }
    manifest_types = column_types(MANIFESTS)
    setting_types = {name: manifest_types[name] for name in defaults}

    parsed = with_json_object(
        requests.distinct(),
        "config_json",
        dict.fromkeys(setting_types, "variant"),
        "config",
    )
    settings = {
        name: F.coalesce(
            F.col(f"config.{name}").try_cast(dtype), F.lit(defaults[name]).cast(dtype)
        )
        for name, dtype in setting_types.items()
    }
    unknown_strategies = F.array_except(
        "strategies", string_array(e.strategy for e in entries)
    )
    status = (
        F.when(F.col("config").isNull(), "bad_json")
        .when(~has_json_types("config", setting_types), "bad_type")
        .when(F.size(unknown_strategies) > 0, "unknown_strategy")
        .otherwise("accepted")
    )
    metadata = {
        "status": status,
        "run_id": F.concat_ws("-", _format_utc_timestamp("submitted_at"), "run_suffix"),
        "created_at": F.col("submitted_at"),
        "engine_version": F.lit(ENGINE_VERSION),
        "n_matches": F.expr(
            "size(strategies) * (size(strategies) + IF(include_self_play, 1L, -1L)) div 2"
        ),
    }
    null_if_rejected = {
        name: F.expr(f"IF(status = 'accepted', {name}, NULL)")
        for name in manifest_types
    }
    validated = (
        parsed.withColumns(settings).withColumns(metadata).withColumns(null_if_rejected)
    )
    return conform_to_schema(validated, VALIDATED_REQUESTS)


def _format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp in UTC, e.g. 20250303T015523, regardless of the session time zone."""
    utc = f"timestampadd(SECOND, unix_seconds({timestamp_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(f"translate(string({utc}), ' -:', 'T')")


def expected_pairings(manifests: DataFrame) -> DataFrame:
    """Build each run's round-robin schedule: one match per pair of roster entries, in roster order.

    Match IDs are computed from the two roster positions, which avoids a sort per run.
    """
    roster_entries = manifests.selectExpr(
        "run_id",
        "n_rounds",
        "llm_n_rounds",
        "strategies",
        "IF(include_self_play, 0, 1) AS skip",
        "posexplode(strategies) AS (seat, player_a)",
    ).selectExpr(
        "run_id",
        "n_rounds",
        "llm_n_rounds",
        "player_a",
        "slice(strategies, seat + skip + 1, size(strategies)) AS opponents",
        "seat * (2L * (size(strategies) - skip) - seat + 1) div 2 AS first_match_id",
    )
    pairs = roster_entries.repartition("run_id", "first_match_id").select(
        "*", F.posexplode("opponents").alias("turn", "player_b")
    )
    return pairs.select(
        "run_id",
        F.expr("first_match_id + turn AS match_id"),
        "player_a",
        "player_b",
        (is_model_player("player_a") | is_model_player("player_b")).alias("is_llm"),
        planned_rounds("player_a", "player_b").alias("planned_rounds"),
    )


def with_planned_rounds(matches: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add `planned_rounds` as in `expected_pairings`, or null for an unscheduled match.

    Both roster positions are derived from the match ID, which avoids generating the full schedule.
    """
    settings = manifests.selectExpr(
        "run_id",
        "n_rounds",
        "llm_n_rounds",
        "strategies",
        "IF(include_self_play, 0, 1) AS skip",
    )
    first_match_ids = """transform(strategies, (name, seat) ->
        seat * (2L * (size(strategies) - skip) - seat + 1) div 2)"""
    matches_with_players = (
        matches.join(settings, "run_id", "left")
        .selectExpr(
            "*", f"filter({first_match_ids}, first -> first <= match_id) AS begun"
        )
        .selectExpr(
            "*", "size(begun) - 1 AS seat", "match_id - array_max(begun) AS turn"
        )
        .selectExpr(
            "*",
            "get(strategies, seat) AS player_a",
            "IF(turn < size(strategies) - seat - skip, int(seat + skip + turn), NULL) AS seat_b",
        )
        .withColumn("player_b", F.get("strategies", F.col("seat_b")))
    )
    n_planned = F.when(
        F.col("seat_b").isNotNull(), planned_rounds("player_a", "player_b")
    )
    return matches_with_players.select(
        *matches.columns, n_planned.alias("planned_rounds")
    )


def pairings_of_started_runs(manifests: DataFrame, log: DataFrame) -> DataFrame:
    """Return `expected_pairings` for the runs that have at least one row in `log`."""
    started_runs = log.select("run_id").distinct()
    return expected_pairings(manifests.join(started_runs, "run_id", "left_semi"))
