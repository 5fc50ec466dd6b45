"""The warehouse run log, which also stores the load watermark."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import RunIdInUseError
from tillhouse.functions.calendar import utc_now
from tillhouse.operators.frames import empty_frame, union_all
from tillhouse.operators.watermarks import latest_success, validate_load_mode
from tillhouse.schemas import LOAD_RUNS
from tillhouse.sources.files import Folder


@dataclass
class Run:
    """A run log record. The job sets ``watermark_end``; ``RunLog`` sets the other fields."""

    run_id: str
    load_mode: str
    watermark_start: datetime | None
    started_at: datetime
    status: str = "RUNNING"
    watermark_end: datetime | None = None
    finished_at: datetime | None = None
    error_message: str | None = None


class RunLog:
    """A log of run start and end events, one small JSON file each, combined with any ``prior_runs_df``.

    The log is append-only and written by the driver, so failures are recorded even if all executors are lost.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prior_runs_df: DataFrame | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._earlier = prior_runs_df

    def _events(self) -> list[DataFrame]:
        event_dfs = [] if self._earlier is None else [self._earlier]
        if self._folder.exists():
            event_dfs.append(
                self._spark.read.json(
                    self._folder.path, schema=LOAD_RUNS, mode="FAILFAST"
                )
            )
        return event_dfs

    def entries(self) -> DataFrame:
        """Return the latest record for each run."""
        events_df = union_all([empty_frame(self._spark, LOAD_RUNS), *self._events()])
        latest_event = F.max_by(
            F.struct(*LOAD_RUNS.names), F.col("status") != "RUNNING"
        )
        return (
            events_df.groupBy("run_id")
            .agg(latest_event.alias("entry"))
            .select("entry.*")
        )

    def _record(self, run: Run, event: str) -> bool:
        return self._folder.create_json(
            f"{hashlib.sha256(run.run_id.encode()).hexdigest()}-{event}.json",
            asdict(run),
        )

    def _look_up(self, run_id: str) -> tuple[bool, datetime | None, datetime | None]:
        """Return whether ``run_id`` exists, plus the finish time and watermark of the latest successful run."""
        event_dfs = self._events()
        if not event_dfs:
            return False, None, None
        run_id_exists, last_success = (
            union_all(event_dfs)
            .agg(F.bool_or(F.col("run_id") == run_id), latest_success())
            .first()
        )
        return bool(run_id_exists), *(last_success or (None, None))

    @contextmanager
    def run(self, run_id: str, mode: str) -> Iterator[Run]:
        """Log RUNNING on entry and SUCCESS on exit. If the block raises, log FAILED with the error and no watermark."""
        validate_load_mode(mode)
        run_id_exists, last_finished_at, watermark = self._look_up(run_id)
        run = Run(run_id, mode, watermark, utc_now())
        if run_id_exists or not self._record(run, "start"):
            raise RunIdInUseError(f"The run id {run_id!r} has already been used")
        try:
            yield run
            run.status = "SUCCESS"
        except BaseException as error:
            run.status, run.watermark_end, run.error_message = (
                "FAILED",
                None,
                str(error) or type(error).__name__,
            )
            raise
        finally:
            # The watermark comes from the latest successful run, so this run must sort last even if
            # clock skew gave an earlier run a finish time in the future.
            run.finished_at = max(
                utc_now(),
                (last_finished_at or datetime.min) + timedelta(microseconds=1),
            )
            self._record(run, "end")
