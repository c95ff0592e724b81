"""Run parameters shared by every job: run id, batch label and a fixed clock reading."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def timestamp_lit(value: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class RunContext:
    """Parameters of one load.

    ``now`` is read once per run and used for every stamp the run writes, so a rerun
    with the same context produces identical tables.
    """

    run_id: str
    now: datetime
    batch: str = "initial"

    def now_lit(self) -> Column:
        return timestamp_lit(self.now)

    def with_batch(self, batch: str) -> "RunContext":
        return replace(self, batch=batch)


# Default clock readings of the retail mart: the initial load runs after the last order
# day of the history, the refresh after the change batches of early January.
INITIAL_LOAD = RunContext(run_id="initial-load", now=utc(2026, 1, 1), batch="initial")
INCREMENTAL_REFRESH = RunContext(run_id="incremental-refresh", now=utc(2026, 1, 15), batch="incremental")
