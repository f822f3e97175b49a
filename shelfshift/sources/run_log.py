"""A persistent log of each step's outcome in a run, used for monitoring and restarts."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from shelfshift.storage import Location

log = logging.getLogger(__name__)

FINISHED = "finished"
PARTIAL = "partial"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """The result of a single step attempt.

    Attributes:
        status: FINISHED, FAILED, SKIPPED, or PARTIAL when only some categories completed.
        unfinished: For a partial step, maps each incomplete category to the reason it did not complete.
        usable: Incomplete categories that have results for some subclasses, which downstream steps can still use.
    """

    status: str
    detail: str = ""
    unfinished: Mapping[str, str] = field(default_factory=dict)
    usable: Sequence[str] = field(default_factory=list)
    at: str = field(
        default_factory=lambda: datetime.now(UTC).isoformat(timespec="seconds")
    )


def describe_error(error: Exception) -> str:
    first_lines = str(error).strip().splitlines()[:3]
    return f"{type(error).__name__}: {' '.join(first_lines)}"


@dataclass(frozen=True)
class RunLog:
    """A log stored as one directory per step, with one small JSON file per attempt."""

    location: Location

    def record(self, step: str, outcome: Outcome) -> Outcome:
        step_dir = self.location / step
        # Runs for other categories may log the same step concurrently, so the attempt number alone is not unique.
        (step_dir / f"{len(step_dir.names()):06d}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(asdict(outcome))
        )
        level = logging.ERROR if outcome.status in (FAILED, PARTIAL) else logging.INFO
        log.log(
            level,
            "%s %s %s",
            step,
            outcome.status,
            outcome.unfinished or outcome.detail,
        )
        return outcome

    def last(self, step: str) -> Outcome | None:
        step_dir = self.location / step
        attempts = step_dir.names()
        return (
            Outcome(**json.loads((step_dir / attempts[-1]).read_text()))
            if attempts
            else None
        )
