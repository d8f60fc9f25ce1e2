"""Run jobs as pipeline steps and record their status in the run log."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from erario.session import create_small_dataframe
from erario.sources.folders import Folder
from erario.warehouse import Warehouse

SUCCESS = "SUCCESS"
ERROR = "ERROR"

RUN_LOG_SCHEMA = (
    "step string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "rows_inserted long, rows_updated long, rows_rejected long, error_code string, message string"
)
_RUN_LOG = "run_log"

log = logging.getLogger(__name__)


class HasRowCounts(Protocol):
    """A job result that reports the number of rows inserted, updated and rejected."""

    rows_inserted: int
    rows_updated: int
    rows_rejected: int


class RowCounts(NamedTuple):
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_rejected: int = 0


@dataclass(frozen=True)
class StepStatus:
    step: str
    status: str
    started_at: datetime
    ended_at: datetime
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_rejected: int = 0
    error_code: str | None = None
    message: str | None = None
    error: Exception | None = field(default=None, repr=False, compare=False)

    def to_json(self) -> str:
        """Serialize the status to a JSON object, omitting null fields and the exception."""
        values = {
            name: value
            for name, value in vars(self).items()
            if value is not None and name != "error"
        }
        return json.dumps(values, default=datetime.isoformat, ensure_ascii=False)


def run_step(
    warehouse: Warehouse,
    step: str,
    job: Callable[[], HasRowCounts],
    *,
    raise_errors: bool = True,
) -> StepStatus:
    """Run ``job`` and append its status and row counts to the warehouse's run log.

    Failures are also logged, then re-raised or, with ``raise_errors=False``, returned as an ERROR status.
    """
    started_at = datetime.now()
    try:
        result = job()
    except Exception as error:
        code = (isinstance(error, PySparkException) and error.getCondition()) or type(
            error
        ).__name__
        message = str(error) or code
        status = StepStatus(
            step,
            ERROR,
            started_at,
            datetime.now(),
            error_code=code,
            message=message,
            error=error,
        )
    else:
        counts = result.rows_inserted, result.rows_updated, result.rows_rejected
        status = StepStatus(step, SUCCESS, started_at, datetime.now(), *counts)

    log.log(logging.ERROR if status.error else logging.INFO, "%s", status.to_json())
    log_path = f"{_RUN_LOG}/{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
    Folder(warehouse.spark, warehouse.root).create_text(
        log_path, status.to_json() + "\n"
    )
    if status.error and raise_errors:
        raise status.error
    return status


def run_chain(
    warehouse: Warehouse, jobs: Mapping[str, Callable[[], HasRowCounts]]
) -> Iterator[StepStatus]:
    """Run named jobs in order, yielding each job's status as it finishes. Stop at the first failure."""
    for step, job in jobs.items():
        status = run_step(warehouse, step, job, raise_errors=False)
        yield status
        if status.error:
            return


def run_to_completion(steps: Iterable[StepStatus]) -> list[StepStatus]:
    """Run a chain to completion and return each step's status. Re-raise the error if a step failed."""
    statuses = list(steps)
    if statuses[-1].error:
        raise statuses[-1].error
    return statuses


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's full run log, with one row per step run."""
    if not Folder(warehouse.spark, warehouse.root).names(_RUN_LOG):
        return create_small_dataframe(warehouse.spark, [], RUN_LOG_SCHEMA)
    return warehouse.spark.read.schema(RUN_LOG_SCHEMA).json(
        f"{warehouse.root}/{_RUN_LOG}"
    )
