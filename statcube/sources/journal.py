"""Calls to outside services that are retried with back-off and never repeated by a retried task.

Spark commits a task's output only when the task ends, so one that is lost would make all its calls
again. Here every attempt is committed on its own, as a small file in shared storage that is named
after the request. A later task, or a later run on the same folder, goes on from there.
"""

import hashlib
import json
import random
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs

from statcube.sources.storage import resolve_executor_path


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff capped at ``longest_pause``, with up to ``attempts`` calls per request."""

    attempts: int = 3
    first_pause: float = 1.0
    longest_pause: float = 60.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError(f"attempts must be at least 1, got {self.attempts}")

    def pause(self, failure_count: int) -> None:
        """Sleep for 50-100% of the backoff delay; the jitter keeps tasks from retrying in sync."""
        delay_seconds = min(
            self.first_pause * 2 ** (failure_count - 1), self.longest_pause
        )
        self.sleep(random.uniform(delay_seconds / 2, delay_seconds))


@dataclass(frozen=True)
class AttemptJournal:
    """Journal of request attempts under the qualified path ``folder``, for use within a task."""

    folder: str
    backoff: RetryPolicy = RetryPolicy()

    def attempts(
        self,
        request: object,
        call: Callable[[], dict],
        is_final: Callable[[dict], bool],
    ) -> Iterator[dict]:
        """Yield recorded or new responses to ``request`` until one is final or retries run out."""
        request_hash = hashlib.sha256(
            json.dumps(request, sort_keys=True).encode()
        ).hexdigest()
        for failure_count in range(self.backoff.attempts):
            path = f"{self._storage[1]}/{request_hash[:2]}/{request_hash}-{failure_count + 1}.json.zst"
            if (response := self._recorded(path)) is None:
                if failure_count:
                    self.backoff.pause(failure_count)
                self._commit(path, response := call())
            yield response
            if is_final(response):
                return

    @cached_property
    def _storage(self) -> tuple[fs.FileSystem, str]:
        return resolve_executor_path(self.folder)

    def _recorded(self, path: str) -> dict | None:
        try:
            with self._storage[0].open_input_stream(path, "zstd") as stream:
                return json.loads(stream.read())
        except FileNotFoundError:
            return None

    def _commit(self, path: str, response: dict) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        file_system = self._storage[0]
        temp_path = f"{path}.{uuid.uuid4().hex}"
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(temp_path, "zstd") as stream:
            stream.write(json.dumps(response).encode())
        file_system.move(temp_path, path)
