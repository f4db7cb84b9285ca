"""Tests for retries, backoff, rate limits and restarts, using stub models and replies."""

import time
from itertools import pairwise
from types import SimpleNamespace

import pytest

from dyadlake.lake import replays
from dyadlake.lake.replays import CallPolicy, ReplayStore
from dyadlake.sources.drafts import append
from tests.support import column, records

VALID_REPLY = '{"action": "D", "reason": "at last"}'


def make_requests_df(spark, n_requests):
    move_exprs = (
        "'r' run_id",
        "0L match_id",
        "'a' slot",
        "int(id) round",
        "'llm_x' persona",
    )
    request_exprs = (
        "'m' model",
        "'rules' system_text",
        "concat('round ', id) prompt",
        "7L request_seed",
    )
    return spark.range(n_requests).selectExpr(
        *move_exprs, *request_exprs, "'C' prev_opponent_action"
    )


def test_retries_only_failed_requests_with_exponential_backoff(
    spark, tmp_path, monkeypatch
):
    call_log, delays = tmp_path / "calls.txt", []

    def call_flaky_model(request):
        with call_log.open("a") as log_file:
            print(request.system_text, request.prompt, request.seed, file=log_file)
        if request.attempt > request.round:
            return VALID_REPLY
        return ["{broken", '{"action": "c"}'][request.attempt - 1]

    monkeypatch.setattr(replays, "time", SimpleNamespace(sleep=delays.append))
    for _ in range(2):
        store = ReplayStore(spark, str(tmp_path))
        store.ask(
            make_requests_df(spark, 8),
            None,
            lambda: call_flaky_model,
            CallPolicy(3, first_wait=5, backoff=3),
        )
    assert delays == [5, 15, 5, 15]

    outcomes = records(store.read(), "round")
    n_attempts = [1, 2, 3, 4, 5, 6, 6, 6]
    assert [row["n_attempts"] for row in outcomes] == n_attempts
    assert [row["answered_in"] for row in outcomes] == [1, 1, 1, 2, 2, 2, None, None]
    decisions = [
        (row["response_raw"], row["action"], row["reasoning"]) for row in outcomes[5:7]
    ]
    assert decisions == [
        (VALID_REPLY, "D", "at last"),
        (None, "C", "[fallback:tit_for_tat] no_reply"),
    ]
    expected_calls = [
        f"rules round {round_number} 7"
        for round_number, n in enumerate(n_attempts)
        for _ in range(n)
    ]
    assert sorted(call_log.read_text().splitlines()) == expected_calls
    history = records(store.attempts().where("round = 3"), "attempt")
    attempt_errors = [(row["pass"], row["error"]) for row in history]
    assert attempt_errors == [
        (1, "bad_json"),
        (1, "bad_action"),
        (1, "no_reply"),
        (2, None),
    ]
    assert column(store.unanswered(make_requests_df(spark, 9)), "attempt", "round") == [
        6,
        6,
        0,
    ]


def test_restart_skips_requests_with_stored_replies(spark, tmp_path, monkeypatch):
    store = ReplayStore(spark, str(tmp_path))

    def fail_after_first_chunk(table, rows):
        return 1 / 0 if table.batches() else append(table, rows)

    def submit_requests():
        store.ask(
            make_requests_df(spark, 12),
            "m",
            lambda: lambda _: VALID_REPLY,
            CallPolicy(calls_per_chunk=6),
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replays, "append", fail_after_first_chunk)
        submit_requests()
    submit_requests()
    assert column(store.read(), "n_attempts") == [1] * 12
    assert set(column(store.read(), "answered_in")) == {1, 2}


def test_rate_limit_applies_across_tasks_and_threads(spark, tmp_path):
    def reply_with_timestamp(request):
        return f'{{"action": "C", "reason": "{time.time()}"}}'

    rate = 5 * spark.sparkContext.defaultParallelism
    store = ReplayStore(spark, str(tmp_path))
    policy = CallPolicy(requests_per_second=rate, calls_per_task=4)
    store.ask(
        make_requests_df(spark, 3 * rate), "m", lambda: reply_with_timestamp, policy
    )
    timestamps = sorted(map(float, column(store.read(), "reasoning")))
    assert min(later - earlier for earlier, later in pairwise(timestamps[::rate])) > 0.6


@pytest.mark.parametrize(
    "name", ["tries", "backoff", "requests_per_second", "first_wait"]
)
def test_call_policy_rejects_negative_values(name):
    with pytest.raises(ValueError, match=name):
        CallPolicy(**{name: -1})
