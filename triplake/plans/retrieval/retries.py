"""Retry logic for transient failures in model calls."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

Request = TypeVar("Request")
Reply = TypeVar("Reply")


def with_retries(
    model: Callable[[Request], Reply], attempts: int = 4, first_pause: float = 0.5
) -> Callable[[Request], Reply]:
    """Wrap a model to retry connection errors and timeouts with exponential backoff.

    Spark also retries failed tasks, but that repeats every call the task has already made.
    """

    def call_with_retries(request: Request) -> Reply:
        for attempt in range(attempts - 1):
            try:
                return model(request)
            except OSError:
                time.sleep(first_pause * 2**attempt)
        return model(request)

    return call_with_retries
