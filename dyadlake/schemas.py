"""Keys and declared schemas (Spark DDL) of every table that is read or stored."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN_KEYS = ("run_id",)
MATCH_KEYS = (*RUN_KEYS, "match_id")
SIDE_KEYS = (*MATCH_KEYS, "player_slot")

STRATEGY_REGISTRY = """
    strategy STRING, kind STRING, default_position INT, persona_text STRING,
    states ARRAY<STRUCT<
        p_cooperate: DOUBLE, next_cc: INT, next_cd: INT, next_dc: INT, next_dd: INT>>"""

RUN_REQUESTS = (
    "request_id BIGINT, submitted_at TIMESTAMP, run_suffix STRING, config_json STRING"
)

# In an archive, run and match IDs are encoded in directory names rather than stored in the files.
ARCHIVED_MANIFEST = """
    created_at TIMESTAMP, engine_version BIGINT, seed BIGINT, n_rounds BIGINT,
    llm_n_rounds BIGINT, ollama_model STRING, n_matches BIGINT, strategies ARRAY<STRING>,
    include_self_play BOOLEAN, payoff_reward BIGINT, payoff_temptation BIGINT,
    payoff_sucker BIGINT, payoff_punishment BIGINT"""

MANIFESTS = f"run_id STRING, {ARCHIVED_MANIFEST}"

ENGINE_VERSION = 2
ADDED_IN_VERSION_2 = ("llm_n_rounds", "ollama_model")

VALIDATED_REQUESTS = (
    f"request_id BIGINT, status STRING, {MANIFESTS}, config_json STRING"
)

ARCHIVED_ROUND = """
    player_a STRING, player_b STRING, round INT, action_a STRING, action_b STRING, payoff_a INT,
    payoff_b INT, cumulative_a BIGINT, cumulative_b BIGINT, reasoning_a STRING,
    reasoning_b STRING"""

ROUNDS = f"row_seq BIGINT, run_id STRING, match_id BIGINT, {ARCHIVED_ROUND}"

ARCHIVE_FILES = f"""
    path STRING, manifest STRUCT<{ARCHIVED_MANIFEST}>, rounds ARRAY<STRUCT<{ARCHIVED_ROUND}>>,
    lines ARRAY<STRING>"""

MOVES = """
    move_seq BIGINT, run_id STRING, match_id BIGINT, player_a STRING, player_b STRING, round INT,
    action_a STRING, action_b STRING, reasoning_a STRING, reasoning_b STRING,
    played_at TIMESTAMP"""

DECISION_FIELDS = """
    slot STRING, round INT, model STRING, persona STRING, prompt STRING, response_raw STRING,
    fallback BOOLEAN, latency_ms DOUBLE, action STRING, reasoning STRING"""

CALLS = f"call_seq BIGINT, run_id STRING, match_id BIGINT, {DECISION_FIELDS}, called_at TIMESTAMP"

DECISION_LINES = "line_seq BIGINT, run_id STRING, match_id BIGINT, line STRING"

DECISIONS = f"line_seq BIGINT, run_id STRING, match_id BIGINT, {DECISION_FIELDS}"

REPLIES = """
    reply_seq BIGINT, run_id STRING, match_id BIGINT, slot STRING, round INT, model STRING,
    response_raw STRING, replied_at TIMESTAMP"""

SILVER_ATTEMPTS = """
    run_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, rolling_window INT,
    bucket_size INT"""

CLEAN_ROUNDS = """
    run_id STRING, match_id BIGINT, round INT, player_slot STRING, player STRING, opponent STRING,
    action STRING, opponent_action STRING, payoff INT, cumulative_score BIGINT, reasoning STRING"""

SILVER_ROUNDS = f"""{CLEAN_ROUNDS},
    cooperated BOOLEAN, betrayed BOOLEAN, mutual_cooperation BOOLEAN, mutual_defection BOOLEAN,
    round_bucket INT, prev_action STRING, prev_opponent_action STRING, coop_rate_so_far DOUBLE,
    rolling_coop_rate DOUBLE, defections_so_far BIGINT, forgave BOOLEAN, retaliated BOOLEAN"""

SIDE_TOTALS = """
    run_id STRING, match_id BIGINT, player_slot STRING, player STRING, opponent STRING,
    round_bucket INT, first_round INT, n_rounds BIGINT, n_cooperated BIGINT,
    n_mutual_cooperation BIGINT, n_mutual_defection BIGINT, points BIGINT, greatest_score BIGINT,
    last_scored_round INT, last_score BIGINT, n_forgave BIGINT, n_retaliated BIGINT"""

GOLD = {
    "tournament_summary": """
        run_id STRING, player STRING, n_matches BIGINT, total_score BIGINT,
        avg_score_per_round DOUBLE, coop_rate DOUBLE, wins BIGINT, losses BIGINT, draws BIGINT,
        win_loss_ratio DOUBLE, rank BIGINT""",
    "matchup_matrix": """
        run_id STRING, player STRING, opponent STRING, n_matches BIGINT, player_score DOUBLE,
        opponent_score DOUBLE, player_coop_rate DOUBLE""",
    "behavioral_drift": """
        run_id STRING, player STRING, round_bucket INT, coop_rate DOUBLE, mutual_coop_rate DOUBLE,
        avg_payoff DOUBLE, n_observations BIGINT""",
    "forgiveness_index": """
        run_id STRING, player STRING, forgiveness_events BIGINT, retaliation_events BIGINT,
        betrayal_responses BIGINT, forgiveness_rate DOUBLE""",
    "run_catalog": MANIFESTS,
    "cross_run_summary": """
        run_id STRING, created_at TIMESTAMP, seed BIGINT, n_rounds BIGINT, payoff_reward BIGINT,
        payoff_temptation BIGINT, payoff_sucker BIGINT, payoff_punishment BIGINT, player STRING,
        rank BIGINT, total_score BIGINT, avg_score_per_round DOUBLE, coop_rate DOUBLE,
        wins BIGINT, losses BIGINT, draws BIGINT""",
}

GOLD_KEYS = {
    "tournament_summary": ("run_id", "player"),
    "matchup_matrix": ("run_id", "player", "opponent"),
    "behavioral_drift": ("run_id", "player", "round_bucket"),
    "forgiveness_index": ("run_id", "player"),
    "run_catalog": RUN_KEYS,
    "cross_run_summary": ("run_id", "player"),
}


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Return a mapping of column name to SQL type, in schema order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    types = column_types(schema)
    return df.selectExpr(
        *(f"CAST({name} AS {types[name]}) AS {name}" for name in types)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    types = column_types(schema)
    null_exprs = (f"CAST(NULL AS {types[name]}) AS {name}" for name in types)
    return spark.range(0).limit(0).selectExpr(*null_exprs)
