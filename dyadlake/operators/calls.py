"""Model call log operators: parsing, failure and latency monitoring, and reasoning analysis.

Rows with the same `call_seq` are duplicates. Each job deduplicates only the columns it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import FALLBACK_TAG, MODEL_PLAYER_PREFIX, is_model_player
from dyadlake.functions.measures import (
    null_if_non_finite,
    ratio_of_sums,
    fraction_where,
    sums,
)
from dyadlake.functions.strict_json import has_json_types, with_json_object
from dyadlake.functions.text import extract_terms
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import join_lookup, route_by_size
from dyadlake.schemas import DECISION_FIELDS, MATCH_KEYS, RUN_KEYS, column_types
from dyadlake.sources.scratch import materialize


def deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Select `call_seq` and the given SQL expressions, deduplicated to one row per call."""
    return calls.selectExpr("call_seq", *columns).distinct()


def parse_decision_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each distinct JSON line, adding a `status` and the decision fields.

    The fields are null unless `status` is 'ok'. Invalid lines get the first applicable status of
    'blank', 'bad_json', 'bad_type' and 'bad_value'.
    """
    types = column_types(DECISION_FIELDS)
    parsed = with_json_object(
        lines.distinct(), "line", dict.fromkeys(types, "variant"), "record"
    )
    casts = {
        name: F.expr(f"try_cast(record.{name} AS {dtype})")
        for name, dtype in types.items()
    }
    status = (
        F.when(~F.col("line").rlike(r"[^ \t\r\n]"), "blank")
        .when(F.col("record").isNull(), "bad_json")
        .when(~has_json_types("record", types), "bad_type")
        .when(
            F.expr("slot IN ('a', 'b') AND action IN ('C', 'D') AND round IS NOT NULL"),
            "ok",
        )
        .otherwise("bad_value")
    )
    field_exprs = (f"IF(status = 'ok', {name}, NULL) AS {name}" for name in types)
    validated = parsed.withColumns(casts).withColumn("status", status)
    return validated.selectExpr(*lines.columns, "status", *field_exprs)


def with_line_numbers(calls: DataFrame) -> DataFrame:
    """Add `line_no`, each distinct call's row number within its match, by slot and then round."""

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        logs = Sequences(MATCH_KEYS, ["slot", "round", "call_seq"], split)
        return logs.scan(df, Scan(sums={"line_no": F.lit(1)}))

    return route_by_size(calls, MATCH_KEYS, build_plan)


def fallback_stats(calls: DataFrame) -> DataFrame:
    """Compute the call count, fallback count and fallback rate per run."""
    by_run = deduplicate_calls(calls, "run_id", "fallback").groupBy("run_id")
    return by_run.agg(
        F.count("*").alias("n_decisions"),
        F.count_if("fallback").alias("n_fallbacks"),
        fraction_where(F.col("fallback")).alias("fallback_rate"),
    )


def fallback_outages(calls: DataFrame, min_calls: int = 5) -> DataFrame:
    """Find outages of at least `min_calls` consecutive failed calls within a run.

    Uses gaps-and-islands grouping: calls in one outage share the same running count of successes.
    """
    succeeded = F.expr("int(NOT fallback)")
    success_scan = Scan(
        sums={"successes_before": succeeded}, totals={"successes": succeeded}
    )

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        timeline = Sequences(RUN_KEYS, ["called_at", "call_seq"], split)
        return timeline.scan(timeline.keep_first(df, "match_id"), success_scan)

    projected = calls.selectExpr(
        *MATCH_KEYS,
        "called_at",
        "call_seq",
        "fallback",
        "response_raw IS NULL AS no_reply",
    )
    failed_calls = route_by_size(projected, RUN_KEYS, build_plan).where("fallback")
    outages = failed_calls.groupBy("run_id", "successes_before").agg(
        F.min_by("call_seq", F.struct("called_at", "call_seq")).alias("first_call_seq"),
        F.min("called_at").alias("started_at"),
        F.max("called_at").alias("ended_at"),
        F.count("*").alias("n_calls"),
        F.count_distinct("match_id").alias("n_matches"),
        F.count_if("no_reply").alias("n_no_reply"),
        F.expr("max(successes) > successes_before AS recovered"),
    )
    return outages.where(F.col("n_calls") >= min_calls).drop("successes_before")


def latency_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate successful-call latency quantiles per model and persona, within 0.1% rank error."""
    valid_calls = calls.where(
        ~F.col("fallback") & null_if_non_finite("latency_ms").isNotNull()
    )
    quantiles = F.percentile_approx(
        "latency_ms", [pct / 100 for pct in percentiles], 1000
    )
    stats = (
        deduplicate_calls(valid_calls, "model", "persona", "latency_ms")
        .groupBy("model", "persona")
        .agg(
            F.count("*").alias("n_calls"),
            quantiles.alias("quantiles"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS p{pct}_ms" for index, pct in enumerate(percentiles)
    )
    return stats.selectExpr("model", "persona", "n_calls", *quantile_exprs, "max_ms")


def model_time_budget(manifests: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the planned call count and estimated duration of each run with model players.

    The estimate uses the mean latency of the run's model over all logged calls, including failures.
    It is null for a model that has never been called.
    """
    by_model = deduplicate_calls(calls, "model", "latency_ms").groupBy("model")
    latencies = by_model.agg(
        F.avg(null_if_non_finite("latency_ms")).alias("avg_latency_ms")
    )
    n_models = F.size(
        F.filter("strategies", lambda name: name.startswith(MODEL_PLAYER_PREFIX))
    )
    sides_per_player = F.expr("size(strategies) + IF(include_self_play, 1L, -1L)")
    planned = manifests.where(n_models > 0).select(
        "run_id",
        F.col("ollama_model").alias("model"),
        (n_models * sides_per_player * F.col("llm_n_rounds")).alias("planned_calls"),
    )
    return join_lookup(planned, materialize(latencies), ["model"], "left").selectExpr(
        *planned.columns,
        "avg_latency_ms",
        "planned_calls * avg_latency_ms / 60000 AS minutes",
    )


def persona_behaviour(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute cooperation and forgiveness rates per model and persona, excluding fallback moves."""
    models = catalog.selectExpr("run_id", "ollama_model AS model").where(
        "model IS NOT NULL"
    )
    is_fallback = F.col("reasoning").startswith(FALLBACK_TAG).eqNullSafe(True)
    is_betrayal_response = ~is_fallback & (F.col("forgave") | F.col("retaliated"))
    run_stats = (
        silver.where(is_model_player("player"))
        .groupBy("run_id", "player")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_if(~is_fallback).alias("n_chosen"),
            F.count_if(~is_fallback & F.col("cooperated")).alias("n_cooperated"),
            F.count_if(is_betrayal_response).alias("n_responses"),
            F.count_if(is_betrayal_response & F.col("forgave")).alias("n_forgave"),
        )
    )
    by_persona = run_stats.join(models, "run_id").groupBy("model", "player")
    return by_persona.agg(
        F.count("*").alias("n_runs"),
        F.sum("n_moves").alias("n_moves"),
        F.expr("sum(n_moves - n_chosen) AS n_fallbacks"),
        ratio_of_sums("n_cooperated", "n_chosen").alias("coop_rate"),
        F.sum("n_responses").alias("betrayal_responses"),
        ratio_of_sums("n_forgave", "n_responses").alias("forgiveness_rate"),
    )


def reason_terms(
    calls: DataFrame, top_n: int = 20, min_decisions: int = 5
) -> DataFrame:
    """Return each persona's `top_n` reasoning terms by the defection rate of calls using them."""
    valid_calls = calls.where(
        "NOT fallback AND reasoning IS NOT NULL AND action IN ('C', 'D')"
    )
    reasons = (
        deduplicate_calls(valid_calls, "persona", "reasoning", "action")
        .groupBy("persona", "reasoning")
        .agg(
            F.count("*").alias("n_decisions"),
            F.expr("count_if(action = 'D') AS n_defections"),
        )
    )
    term_stats = (
        reasons.withColumn(
            "term", F.explode(F.array_distinct(extract_terms("reasoning")))
        )
        .groupBy("persona", "term")
        .agg(
            *sums("n_decisions", "n_defections"),
            ratio_of_sums("n_defections", "n_decisions").alias("defection_rate"),
        )
        .where(F.col("n_decisions") >= min_decisions)
    )
    # Spark also applies the row_number limit before the shuffle, so no task gets a full vocabulary.
    rank_window = Window.partitionBy("persona").orderBy(
        F.desc("defection_rate"), F.desc("n_decisions"), "term"
    )
    return (
        term_stats.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            "persona",
            "term",
            "position",
            "n_decisions",
            "n_defections",
            "defection_rate",
        )
    )
