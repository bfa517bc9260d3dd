"""Run context: the parameters and storage locations of one job run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from linkforge.functions.stamps import DEFAULT_ZONE, run_id_for


@dataclass(frozen=True)
class RunContext:
    """Everything a run needs besides its input tables.

    ``root`` is a shared folder (see :mod:`linkforge.workspace`) holding the
    run's snapshot, exports, delivery results, report, rejects and metrics.
    """

    run_date: date | None
    instant: datetime
    root: str
    job_name: str = "AUDIENCE"
    zone: str = DEFAULT_ZONE
    ledger: str = "audit.link_ledger"
    ledger_location: str | None = None
    max_attempts: int = 3
    parallelism: int = 5
    automation: str = "linkforge"
    user: str = "linkforge"
    note: str = "AUTO"
    mode: str = "AUTO"
    tables: tuple = ("due_calendar", "installment_audience", "link_ledger")
    run_id_override: str | None = field(default=None)
    snapshot_location: str | None = None

    @property
    def run_id(self) -> str:
        return self.run_id_override or run_id_for(self.instant, self.zone)

    @property
    def snapshot_root(self) -> str:
        return self.snapshot_location or f"{self.root}/snapshots"

    def export_path(self) -> str:
        return f"{self.root}/exports/run_id={self.run_id}"

    def report_path(self) -> str:
        return f"{self.root}/reports/run_id={self.run_id}"

    @property
    def results_root(self) -> str:
        return f"{self.root}/results"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/run_metrics"

    @property
    def log_path(self) -> str:
        return f"{self.root}/logs/{self.run_id}.log"

    @property
    def ledger_path(self) -> str:
        return self.ledger_location or f"{self.root}/ledger"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
