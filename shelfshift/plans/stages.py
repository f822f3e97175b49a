"""Run pipeline stages over batches of scopes, with per-scope failure isolation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from shelfshift.sources.run_log import (
    FAILED,
    FINISHED,
    PARTIAL,
    Outcome,
    RunLog,
    describe_error,
)

log = logging.getLogger(__name__)

# A subset of categories, or of one category's subclasses. None selects all of them.
Scopes = tuple[str, ...] | None
StageFunction = Callable[[Scopes], object]


class SubScopesFailed(Exception):
    """Raised when some of a category's subclasses fail. Downstream stages can still process the rest."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(
            {subclass: describe_error(error) for subclass, error in failures.items()}
        )


@dataclass(frozen=True)
class StageRunner:
    """Runs stages and records their outcomes, skipping work that the run log marks as finished.

    Attributes:
        list_categories: Returns the run's categories. Only called after a failure.
    """

    run_log: RunLog
    list_categories: Callable[[], Sequence[str]]

    def run(
        self, name: str, stage_fn: StageFunction, upstream: Sequence[Outcome] = ()
    ) -> Outcome:
        """Run a stage for the categories that have results from all ``upstream`` stages.

        Categories that fail or have incomplete upstream results are logged and retried on the next
        run. A failure that is not specific to any category is logged and re-raised.
        """
        previous = self.run_log.last(name)
        if previous and previous.status == FINISHED:
            return previous
        awaiting_upstream = {
            category: "an earlier stage is unfinished"
            for outcome in upstream
            for category in outcome.unfinished
        }
        blocked = {
            category
            for outcome in upstream
            for category in outcome.unfinished
            if category not in outcome.usable
        }
        pending = None
        if previous and previous.status == PARTIAL:
            pending = tuple(
                category for category in previous.unfinished if category not in blocked
            )
        elif blocked:
            pending = tuple(
                category
                for category in self.list_categories()
                if category not in blocked
            )
        try:
            failures = (
                {}
                if pending == ()
                else isolate_failures(stage_fn, pending, self.list_categories)
            )
        except Exception as error:
            self.run_log.record(name, Outcome(FAILED, describe_error(error)))
            raise
        unfinished = awaiting_upstream | {
            category: describe_error(error) for category, error in failures.items()
        }
        blocked |= {
            category
            for category, error in failures.items()
            if not isinstance(error, SubScopesFailed)
        }
        status = PARTIAL if unfinished else FINISHED
        usable = sorted(unfinished.keys() - blocked)
        return self.run_log.record(
            name, Outcome(status, unfinished=unfinished, usable=usable)
        )


def isolate_failures(
    stage_fn: StageFunction, pending: Scopes, list_scopes: Callable[[], Sequence[str]]
) -> dict[str, Exception]:
    """Run the pending scopes. On failure, isolate the failing ones, finish the rest, and return errors by scope."""
    try:
        stage_fn(pending)
    except Exception as error:
        attempted_scopes = tuple(list_scopes()) if pending is None else pending
        if not attempted_scopes:
            raise
        log.warning("%s; looking for the scopes at fault", describe_error(error))
        # Fail fast: an error raised with no scopes is not scope-specific and would recur for every scope.
        stage_fn(())
        return _bisect_failures(stage_fn, attempted_scopes, error)
    return {}


def _bisect_failures(
    stage_fn: StageFunction, scopes: tuple[str, ...], error: Exception
) -> dict[str, Exception]:
    """Recursively bisect a failed batch to find the failing scopes, completing the others in the process."""
    if len(scopes) == 1:
        return {scopes[0]: error}
    failures = {}
    middle = len(scopes) // 2
    for batch in (scopes[:middle], scopes[middle:]):
        try:
            stage_fn(batch)
        except Exception as batch_error:
            failures |= _bisect_failures(stage_fn, batch, batch_error)
    return failures
