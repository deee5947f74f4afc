"""Run tracking: the run ID, phase durations and result."""

import hashlib
import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from types import TracebackType
from typing import Self

from stewardry.sources.folder import Folder

_PARAMETERS_FILE = "parameters.json"
_RESULT_FILE = "result.json"

_log = logging.getLogger(__name__)


class Journal:
    """Context manager that writes a run's outcome as JSON on exit, whether it succeeded or failed.

    Each run has a folder, with ``result.json`` once it has succeeded and one ``failure*.json`` per
    failed attempt. If the last run has no result and had the same parameters, apart from ``now``, its
    ``run_id`` and ``now`` are reused, so that steps already persisted are skipped.
    """

    def __init__(self, runs_folder: Folder, parameters: dict) -> None:
        stable_parameters = {
            name: value for name, value in parameters.items() if name != "now"
        }
        digest = hashlib.sha256(
            json.dumps(stable_parameters, sort_keys=True, default=str).encode()
        ).hexdigest()[:8]
        last_run_id = next(reversed(runs_folder.names()), "0-")
        last_number, _, last_digest = last_run_id.partition("-")
        resumed = last_digest == digest and not runs_folder.has(
            f"{last_run_id}/{_RESULT_FILE}"
        )
        self.run_id = last_run_id if resumed else f"{int(last_number) + 1:08d}-{digest}"
        self._folder = runs_folder / self.run_id
        self.now = parameters["now"]
        if self._folder.has(_PARAMETERS_FILE):
            self.now = datetime.fromisoformat(
                self._folder.read_json(_PARAMETERS_FILE)["now"]
            )
        parameters = parameters | {"now": self.now}
        self.report = {
            "run_id": self.run_id,
            "resumed": resumed,
            "parameters": parameters,
            "phases": [],
        }
        self._started = time.monotonic()

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.report |= {
            "success": error is None,
            "duration_seconds": time.monotonic() - self._started,
        }
        if error is None:
            self._folder.write_json(_RESULT_FILE, self.report)
        else:
            self.report |= {"error_type": kind.__name__, "error": str(error)}
            self._folder.write_json(
                self._folder.unused("failure", ".json"), self.report
            )

    def register(self) -> None:
        """Persist the run's parameters before it writes any data, so it can be resumed even if it is killed."""
        if not self._folder.has(_PARAMETERS_FILE):
            self._folder.write_json(_PARAMETERS_FILE, self.report["parameters"])

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Time a phase and record whether it succeeded."""
        entry = {"name": name, "succeeded": False}
        self.report["phases"].append(entry)
        started = time.monotonic()
        try:
            yield
            entry["succeeded"] = True
        finally:
            entry["duration_seconds"] = time.monotonic() - started
            _log.info("run %s: %s", self.run_id, entry)
