"""Replay logged moves against a model, storing every attempt to avoid paying for a call twice."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.functions.measures import fraction_where
from dyadlake.operators.prompts import (
    CALLS_PER_CHUNK,
    MOVE_KEYS,
    REQUEST_COLUMNS,
    iter_chunks,
    send_requests,
)
from dyadlake.operators.replies import with_decision, with_parsed_reply
from dyadlake.schemas import column_types, conform_to_schema
from dyadlake.settings import require_positive
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable
from dyadlake.sources.drafts import append
from dyadlake.sources.model_server import ModelClient
from dyadlake.sources.scratch import materialize

_REQUESTS_SCHEMA = """
    run_id STRING, match_id BIGINT, slot STRING, round INT, model STRING, persona STRING,
    system_text STRING, prompt STRING, request_seed BIGINT, prev_opponent_action STRING"""
_ATTEMPTS_SCHEMA = f"""{_REQUESTS_SCHEMA},
    pass INT, attempt INT, response_raw STRING, latency_ms DOUBLE, error STRING"""


@dataclass(frozen=True)
class CallPolicy:
    """Retry, rate limit and concurrency settings for one pass of model calls.

    Attributes:
        tries: Maximum attempts per request.
        first_wait: Seconds before the first retry.
        backoff: Multiplier applied to the delay after each retry.
        requests_per_second: Rate limit across all tasks; None for no limit.
        calls_per_task: Concurrent requests per task.
        calls_per_chunk: Approximate number of calls per write, which an interruption can lose.
    """

    tries: int = 3
    first_wait: float = 1.0
    backoff: float = 2.0
    requests_per_second: float | None = None
    calls_per_task: int = 1
    calls_per_chunk: int = CALLS_PER_CHUNK

    def __post_init__(self) -> None:
        require_positive(
            tries=self.tries,
            backoff=self.backoff,
            calls_per_task=self.calls_per_task,
            calls_per_chunk=self.calls_per_chunk,
        )
        if self.first_wait < 0:
            raise ValueError(f"first_wait must not be negative, got {self.first_wait}")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError(
                f"requests_per_second must be positive: {self.requests_per_second}"
            )


class ReplayStore:
    """A log of call attempts under `root`. A request is identified by its move and full payload.

    Passes over different requests, such as those for two models, may run concurrently.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = BatchTable(spark, f"{root}/attempts", _ATTEMPTS_SCHEMA)

    def ask(
        self,
        prompts: DataFrame,
        model: str | None,
        client_factory: Callable[[], ModelClient],
        policy: CallPolicy = CallPolicy(),
    ) -> None:
        """Make one pass over the rendered `prompts` that have no valid stored reply from `model`.

        If `model` is None, each run's own model is used. All pending requests are sent once, then
        the failures are retried together, and so on; no executor is held during backoff. Exceptions
        and invalid replies from a call never fail the job. Rerun after an interruption or outage.
        """
        if model is not None:
            prompts = prompts.withColumn("model", F.lit(model))
        pass_number = (self.attempts().agg(F.max("pass")).first()[0] or 0) + 1
        pending = materialize(self.unanswered(prompts))
        for n_retries in range(policy.tries):
            if pending.isEmpty():
                return
            if n_retries:
                time.sleep(policy.first_wait * policy.backoff ** (n_retries - 1))
            attempt_exprs = (f"{pass_number} AS pass", "attempt + 1 AS attempt")
            requests = pending.selectExpr(
                *column_types(_REQUESTS_SCHEMA), *attempt_exprs
            )
            pending = self._try_once(requests, client_factory, policy).where(
                "error IS NOT NULL"
            )

    def _try_once(
        self,
        requests: DataFrame,
        client_factory: Callable[[], ModelClient],
        policy: CallPolicy,
    ) -> DataFrame:
        limits = policy.calls_per_task, policy.requests_per_second
        chunks = iter_chunks(requests, policy.calls_per_chunk)
        responses = (
            with_parsed_reply(send_requests(chunk, client_factory, *limits))
            for chunk in chunks
        )
        return self._table.read([append(self._table, df) for df in responses])

    def attempts(self) -> DataFrame:
        """Return each call's request, `pass`, `attempt`, raw reply, latency and any `error`."""
        return self._table.read().drop(BATCH_COLUMN)

    def unanswered(self, prompts: DataFrame) -> DataFrame:
        """Return the `prompts` that have no valid stored reply, with their last `attempt` number."""
        request_key = F.struct(*MOVE_KEYS, *REQUEST_COLUMNS).alias("request")
        status_aggs = (
            F.max("attempt").alias("attempt"),
            F.expr("bool_or(error IS NULL) AS answered"),
        )
        statuses = self.attempts().groupBy(request_key).agg(*status_aggs)
        requests = (
            conform_to_schema(prompts, _REQUESTS_SCHEMA)
            .select("*", request_key)
            .join(statuses, "request", "left")
        )
        pending = requests.where("answered IS NOT TRUE")
        return pending.drop("request", "answered").fillna({"attempt": 0})

    def read(self) -> DataFrame:
        """Return each request's `n_attempts`, first successful pass (`answered_in`) and decision.

        Without a valid reply, `response_raw` is null and the decision is a fallback. `latency_ms`
        comes from the last attempt.
        """
        by_request = self.attempts().groupBy(*column_types(_REQUESTS_SCHEMA))
        outcomes = by_request.agg(
            F.count("*").alias("n_attempts"),
            F.expr("min(pass) FILTER (WHERE error IS NULL) AS answered_in"),
            F.expr(
                "min_by(response_raw, attempt) FILTER (WHERE error IS NULL) AS response_raw"
            ),
            F.max_by("latency_ms", "attempt").alias("latency_ms"),
        )
        return with_decision(with_parsed_reply(outcomes)).drop(
            "reply", "error", "prev_opponent_action"
        )

    def compare(self) -> DataFrame:
        """Summarize calls, fallback rate, cooperation rate and latency per model and persona.

        The cooperation rate excludes fallbacks.
        """
        is_model_decision = ~F.col("fallback")
        grouped = self.read().groupBy("model", "persona")
        return grouped.agg(
            F.count("*").alias("n_calls"),
            fraction_where(~is_model_decision).alias("fallback_rate"),
            fraction_where(F.col("action") == "C", is_model_decision).alias(
                "coop_rate"
            ),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
