"""LLM request types, a rate limiter and a client for Ollama-compatible chat APIs."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import Any
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ModelRequest:
    """The request payload sent to a model for one move."""

    model: str | None
    system_text: str
    prompt: str
    reply_schema: dict[str, Any]
    temperature: float
    seed: int


@dataclass(frozen=True)
class TrackedRequest(ModelRequest):
    """A request whose attempts are persisted. Clients may use these fields for tracing."""

    run_id: str
    match_id: int
    slot: str
    round: int
    attempt: int


# A client returns the model's raw response. If it raises, the move uses the fallback action.
ModelClient = Callable[[ModelRequest], str]


class RateLimiter:
    """Thread-safe limiter that starts calls `interval` seconds apart after an initial `delay`."""

    def __init__(self, interval: float, delay: float = 0.0) -> None:
        self._interval = interval
        self._next_start = time.monotonic() + delay
        self._lock = Lock()

    def wait(self) -> None:
        """Block until the next call is allowed. Idle time does not accumulate burst capacity."""
        with self._lock:
            now = time.monotonic()
            start = max(now, self._next_start)
            self._next_start = start + self._interval
        if start > now:
            time.sleep(start - now)


@dataclass(frozen=True)
class ChatClient:
    """A `ModelClient` for the server at `url`, which must be reachable from every executor."""

    url: str
    timeout_seconds: float = 120

    def __call__(self, request: ModelRequest) -> str:
        messages = {"system": request.system_text, "user": request.prompt}
        body = {
            "model": request.model,
            "messages": [
                {"role": role, "content": text} for role, text in messages.items()
            ],
            "format": request.reply_schema,
            "options": {"temperature": request.temperature, "seed": request.seed},
            "stream": False,
        }
        http_request = Request(
            f"{self.url.rstrip('/')}/api/chat",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        with urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["message"]["content"]
