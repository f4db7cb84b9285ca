"""Tests for prompts, batch inference and call statistics, using synthetic personas and replies."""

import io
import json
from dataclasses import asdict

import pytest

from dyadlake.lake import Lake
from dyadlake.operators.prompts import REPLY_SCHEMA, batch_decisions, render_prompts
from dyadlake.plans import model_players
from dyadlake.sources import model_server
from dyadlake.sources.batches import BatchTable
from dyadlake.sources.scratch import materialize
from tests.support import (
    column,
    duckdb_rows,
    make_input_df,
    make_manifest,
    match,
    records,
)


@pytest.fixture(scope="module")
def prompts(spark, odd):
    moves = match("CCCDDDDDC", "CDDDDDDDC", "llm_kind")
    moves += match("DC", "CC", "x", "llm_kind", match_id=1)
    prompts_df = render_prompts(
        make_input_df(spark, "move_log", moves),
        make_input_df(
            spark,
            "run_manifests",
            [make_manifest(payoff_sucker=-2, n_rounds=777, llm_n_rounds=777)],
        ),
        make_input_df(spark, "strategy_registry", odd["strategy_registry"]),
    )
    return materialize(prompts_df)


def test_prompts_round_half_to_even_and_omit_match_length(prompts):
    rows = records(prompts.where("match_id = 0"), "round")
    assert rows[0]["prompt"] == "round=1; no history"
    assert (
        rows[8]["prompt"] == "round=9; recent=CDDDDDDD; theirs=12%; mine=38%; last=DD"
    )
    rules = "Points: CC 3, DC 5, CD -2, DD 1. Length unknown."
    assert {row["system_text"] for row in rows} == {f"{rules}\n\nBe 100% kind.\n%s"}


@pytest.mark.parametrize("calls_per_task", [1, 4])
def test_requests_include_prompts_schema_and_per_side_seed(prompts, calls_per_task):
    def echo_client(request):
        return json.dumps(
            {"action": "D", "reason": "because", "request": asdict(request)}
        )

    rows = records(batch_decisions(prompts, lambda: echo_client, calls_per_task))
    assert len(rows) == 11
    for row in rows:
        sent_request = json.loads(row["response_raw"])["request"]
        assert sent_request.pop("system_text").endswith("kind.\n%s")
        assert sent_request == {
            "model": "tiny:1b",
            "prompt": row["prompt"],
            "reply_schema": REPLY_SCHEMA,
            "temperature": 0.7,
            "seed": row["request_seed"],
        }
        assert (row["action"], row["reasoning"], row["fallback"]) == (
            "D",
            "because",
            False,
        )
        assert row["latency_ms"] >= 0
        assert 0 <= row["request_seed"] < 2**31
    assert len({(row["match_id"], row["request_seed"]) for row in rows}) == 2
    assert len({row["request_seed"] for row in rows}) == 2


@pytest.mark.parametrize(
    ("client_factory", "error"),
    [
        (lambda: 1 / 0, "no_reply"),
        (lambda: lambda request: 1 / 0, "no_reply"),
        (lambda: lambda request: "{broken", "bad_json"),
    ],
    ids=["no_client", "call_raises", "bad_reply"],
)
def test_failed_call_falls_back_to_tit_for_tat(prompts, client_factory, error):
    rows = records(
        batch_decisions(prompts.where("match_id = 1"), client_factory), "round"
    )
    assert [row["action"] for row in rows] == ["C", "D"]
    assert all(row["fallback"] for row in rows)
    assert {row["reasoning"] for row in rows} == {f"[fallback:tit_for_tat] {error}"}


def test_restart_skips_calls_in_checkpointed_chunks(prompts, tmp_path, monkeypatch):
    call_log = tmp_path / "calls.txt"
    original_write = BatchTable.write

    def logging_client(request):
        with call_log.open("a") as log_file:
            print(request.seed, request.prompt, file=log_file)
        return '{"action": "C"}'

    def run_inference(prompts_df):
        return batch_decisions(
            prompts_df, lambda: logging_client, folder=str(tmp_path), calls_per_chunk=4
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            BatchTable,
            "write",
            lambda *args: original_write(*args) if args[1] < 3 else 1 / 0,
        )
        run_inference(prompts)
    assert 0 < len(call_log.read_text().splitlines()) < 11
    assert column(run_inference(prompts), "fallback") == [False] * 11
    assert run_inference(prompts.where("match_id = 1")).count() == 2
    assert len(call_log.read_text().splitlines()) == 11


def test_replay_retries_only_calls_without_reply(spark, prompts, tmp_path):
    replays = Lake(spark, str(tmp_path)).replays
    replays.ask(prompts, "flaky", lambda: 1 / 0)
    assert column(replays.compare(), "fallback_rate") == [1]
    for model, action in [("flaky", "C"), ("flaky", "D"), ("harsh", "D")]:
        reply = json.dumps({"action": action})
        replays.ask(prompts, model, lambda reply=reply: lambda request: reply)
    rows = records(replays.compare(), "model")
    model_stats = [(row["model"], row["n_calls"], row["coop_rate"]) for row in rows]
    assert model_stats == [("flaky", 11, 1), ("harsh", 11, 0)]


def test_chat_client_posts_request_and_returns_reply(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append((http_request.full_url, json.loads(http_request.data)))
        return io.BytesIO(b'{"message": {"content": "the reply"}}')

    monkeypatch.setattr(model_server, "urlopen", fake_urlopen)
    request = model_server.ModelRequest("m", "rules", "your move", REPLY_SCHEMA, 0.7, 5)
    assert model_server.ChatClient("http://models.invalid/")(request) == "the reply"
    ((url, body),) = sent_requests
    assert url == "http://models.invalid/api/chat"
    assert [message["content"] for message in body["messages"]] == [
        "rules",
        "your move",
    ]
    assert (body["format"], body["options"]) == (
        REPLY_SCHEMA,
        {"temperature": 0.7, "seed": 5},
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    groups = duckdb_rows(
        any_dir,
        """SELECT model, persona, list(latency_ms ORDER BY latency_ms) AS latencies
           FROM (SELECT DISTINCT * FROM llm_decisions)
           WHERE NOT fallback AND isfinite(latency_ms) GROUP BY ALL ORDER BY ALL""",
    )
    rows = records(
        model_players.approx_latency_quantiles(spark, any_dir), "model", "persona"
    )
    for row, group in zip(rows, groups, strict=True):
        latencies, n = group["latencies"], row["n_calls"]
        assert (n, row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, ms in enumerate(latencies, 1)
                if ms == row[f"p{percentile}_ms"]
            ]
            assert any(
                abs(rank - percentile / 100 * n) <= 0.001 * n + 1 for rank in ranks
            )
