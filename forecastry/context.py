"""Run identity: ids, clock and user come from one injectable object."""

from __future__ import annotations

import datetime as dt
import getpass
import uuid
from dataclasses import dataclass, field


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Who runs what, and when.  Tests and reports pass fixed values."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: dt.datetime = field(default_factory=_now)
    user: str = field(default_factory=getpass.getuser)
    clock: object = None  # callable returning the logging time; default: wall clock

    def now(self) -> dt.datetime:
        return self.clock() if callable(self.clock) else _now()

    def for_model(self, model_name: str) -> "RunContext":
        """A run id of its own per model, stable for a given batch id."""
        rid = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{self.run_id}/{model_name}"))
        return RunContext(rid, self.started_at, self.user, self.clock)


def fixed_context(run_id: str = "run-0001", at: str = "2025-07-01 00:00:00",
                  user: str = "forecast_service") -> RunContext:
    """A context whose clock never moves: deterministic ids and times."""
    t = dt.datetime.fromisoformat(at)
    return RunContext(run_id=run_id, started_at=t, user=user, clock=lambda: t)
