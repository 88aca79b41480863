"""Backoff for service calls, coordinated across callers through shared storage."""

import threading
import time
import uuid
from contextlib import suppress

from ownerline.session import pickle_module_by_value
from ownerline.sources.folders import open_file_system

pickle_module_by_value(__name__)

POLL_INTERVAL_S = 0.25


class Backoff:
    """A backoff deadline shared by the threads of one task. No call may start before it."""

    def __init__(self):
        self._until, self._lock = 0.0, threading.RLock()

    def seconds_left(self) -> float:
        return max(self._until - time.time(), 0.0)

    def extend(self, seconds: float) -> None:
        """Extend the backoff to at least ``seconds`` from now."""
        with self._lock:
            self._until = max(self._until, time.time() + seconds)


class SharedBackoff(Backoff):
    """A backoff shared across tasks through a small file, which each task polls at most once per ``POLL_INTERVAL_S``.

    Concurrent updates are last-write-wins. If that shortens the backoff, the service will request another.
    """

    def __init__(self, uri: str):
        super().__init__()
        self._file_system, self._path = open_file_system(uri)
        self._looked_at = 0.0

    def _look(self) -> None:
        with suppress(FileNotFoundError), self._file_system.open_input_file(
            self._path
        ) as file:
            self._until = max(self._until, float(file.read()))
        self._looked_at = time.time()

    def seconds_left(self) -> float:
        with self._lock:
            if time.time() - self._looked_at >= POLL_INTERVAL_S:
                self._look()
        return super().seconds_left()

    def extend(self, seconds: float) -> None:
        with self._lock:
            self._look()
            super().extend(seconds)
            with self._file_system.open_output_stream(
                temp_path := f"{self._path}-{uuid.uuid4().hex}"
            ) as file:
                file.write(repr(self._until).encode())
            self._file_system.move(temp_path, self._path)
