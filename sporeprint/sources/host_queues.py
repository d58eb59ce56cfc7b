"""Per-host request scheduling for a task's threads, so that a rate-limited host does not block the others."""

from __future__ import annotations

import heapq
import threading
import time
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class _HostState:
    waiting: deque[tuple[str, int]] = field(default_factory=deque)
    rests_until: float = 0.0
    rests_in_a_row: int = 0


class HostQueues:
    """Per-host URL queues, served round-robin, with exponential backoff for hosts that throttle requests.

    A throttled URL is requeued up to ``max_retries`` times. A host is abandoned once it has backed off more than
    ``max_retries`` times without an unthrottled response in between, or asks for a delay longer than ``max_backoff``.
    Its remaining URLs are still returned, so that the caller can record them without sending a request.
    """

    def __init__(
        self, initial_backoff: float, max_backoff: float, max_retries: int
    ) -> None:
        self._back_off = initial_backoff
        self._max_rest = max_backoff
        self._retries = max_retries
        self._hosts: dict[str, _HostState] = {}
        self._turns: list[tuple[float, str]] = []
        self._changed = threading.Condition()

    def add(self, urls: Iterable[str]) -> None:
        with self._changed:
            for url in urls:
                self._enqueue(url, 0)

    def take(self) -> tuple[str, int, bool]:
        """Block until a host is ready, then return its next URL, the URL's retry count and whether to request it."""
        with self._changed:
            while True:
                now = time.monotonic()
                if not self._turns or self._turns[0][0] > now:
                    self._changed.wait(self._turns[0][0] - now if self._turns else None)
                    continue
                host = heapq.heappop(self._turns)[1]
                state = self._hosts[host]
                item = state.waiting.popleft() if state.rests_until <= now else None
                if state.waiting:
                    heapq.heappush(self._turns, (max(now, state.rests_until), host))
                if item:
                    return *item, state.rests_in_a_row <= self._retries

    def answered(self, url: str) -> None:
        with self._changed:
            self._hosts[_extract_host(url)].rests_in_a_row = 0

    def throttled(self, url: str, retry_count: int, retry_after: float) -> bool:
        """Back off from the URL's host and return whether the URL was requeued."""
        with self._changed:
            state = self._hosts[_extract_host(url)]
            now = time.monotonic()
            # Concurrent in-flight requests are throttled together, so count them as a single backoff.
            state.rests_in_a_row += state.rests_until <= now
            if retry_after > self._max_rest or state.rests_in_a_row > self._retries:
                state.rests_in_a_row = self._retries + 1
                return False
            backoff = min(
                self._back_off * 2 ** (state.rests_in_a_row - 1), self._max_rest
            )
            state.rests_until = max(state.rests_until, now + backoff, now + retry_after)
            if retry_count < self._retries:
                self._enqueue(url, retry_count + 1)
            return retry_count < self._retries

    def _enqueue(self, url: str, retry_count: int) -> None:
        host = _extract_host(url)
        state = self._hosts.setdefault(host, _HostState())
        if not state.waiting:
            heapq.heappush(self._turns, (state.rests_until, host))
        state.waiting.append((url, retry_count))
        self._changed.notify_all()


def _extract_host(url: str) -> str:
    return url.partition("://")[2].partition("/")[0].lower()
