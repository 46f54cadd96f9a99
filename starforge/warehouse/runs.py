"""The run log, which also serves as the writer lock and the commit log.

A run starts by creating `started/<id>` and ends when `finished/<id>` is created. Each file can be
created only once, so two runs cannot share an id. Recording success is what publishes a run's
data, so a run that a later one has marked as failed can no longer publish.
"""

import json
import logging
from datetime import UTC, datetime
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from starforge.runtime.files import Folder
from starforge.runtime.frames import literal_rows

RUNNING = "Running"
SUCCESS = "Success"
FAILED = "Failed"

MANUAL = "Manual"
CRON = "Cron"
STREAM = "Stream"
TRIGGERS = (MANUAL, CRON, STREAM)

HEARTBEAT_SECONDS = 10
DEFAULT_LEASE_SECONDS = 120

log = logging.getLogger(__name__)


class RunInProgressError(RuntimeError):
    """Another run is writing to the warehouse."""


class RunLog:
    """A warehouse's run history. A run's lease expires after `lease_seconds` without a heartbeat."""

    def __init__(self, spark: SparkSession, location: str, lease_seconds: float):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._lease_seconds = lease_seconds

    def start(self, trigger: str) -> int:
        """Claim the next run id, first marking the previous run as failed if its lease expired."""
        if trigger not in TRIGGERS:
            raise ValueError(f"trigger must be one of {TRIGGERS}, not {trigger!r}")
        last_run_id = self._last_started()
        if last_run_id and self.status(last_run_id) == RUNNING:
            if self._silent_seconds(last_run_id) < self._lease_seconds:
                raise RunInProgressError(f"run {last_run_id} is still alive")
            self.finish(
                last_run_id, FAILED, "The run stopped without reporting an outcome"
            )
        run_id = last_run_id + 1
        entry = {"run_id": run_id, "trigger_type": trigger, "started_at": _now()}
        if not self._folder.create_once(f"started/{run_id}.json", json.dumps(entry)):
            raise RunInProgressError(
                f"run {run_id} has just been started by someone else"
            )
        return run_id

    def finish(
        self, run_id: int, status: str, error_message: str | None = None
    ) -> bool:
        """Record a run's final status. Return False if one is already recorded."""
        entry = {
            "run_id": run_id,
            "finished_at": _now(),
            "status": status,
            "error_message": error_message,
        }
        return self._folder.create_once(f"finished/{run_id}.json", json.dumps(entry))

    def keep_alive(self, run_id: int) -> Event:
        """Send heartbeats for a run until the returned event is set or the process ends."""
        stop_event = Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(HEARTBEAT_SECONDS):
                try:
                    self._folder.write(f"heartbeats/{run_id}", _now())
                except Exception:
                    log.warning("Run %d missed a heartbeat", run_id, exc_info=True)

        Thread(target=send_heartbeats, name=f"heartbeat-{run_id}", daemon=True).start()
        return stop_event

    def status(self, run_id: int) -> str:
        """Return the run's status: Running, Success or Failed."""
        path = f"finished/{run_id}.json"
        if not self._folder.exists(path):
            return RUNNING
        return json.loads(self._folder.read(path))["status"]

    def last_success(self) -> int | None:
        """Return the id of the latest run that published its data, if any."""
        run_ids_desc = range(self._last_started(), 0, -1)
        return next(
            (run_id for run_id in run_ids_desc if self.status(run_id) == SUCCESS), None
        )

    def entries(self) -> DataFrame:
        """Return one row per run with its trigger, start and end times, status and error."""
        started_df = self._read(
            "started", "run_id bigint, trigger_type string, started_at timestamp"
        )
        finished_df = self._read(
            "finished",
            "run_id bigint, finished_at timestamp, status string, error_message string",
        )
        return started_df.join(finished_df, "run_id", "left").fillna(
            {"status": RUNNING}
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self._folder.exists(name):
            return literal_rows(self._spark, [], schema)
        return self._spark.read.schema(schema).json(f"{self._folder.location}/{name}")

    def _silent_seconds(self, run_id: int) -> float:
        heartbeat_path = f"heartbeats/{run_id}"
        liveness_path = (
            heartbeat_path
            if self._folder.exists(heartbeat_path)
            else f"started/{run_id}.json"
        )
        return max(self._folder.age_seconds(liveness_path), 0)

    def _last_started(self) -> int:
        """Find the latest run id. Ids are contiguous, so binary search avoids listing every run."""
        low, high = 0, 1
        while self._folder.exists(f"started/{high}.json"):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(f"started/{mid}.json"):
                low = mid
            else:
                high = mid
        return low


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="milliseconds")
