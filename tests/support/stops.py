"""Fault injection for simulating a job crash at a given step."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from lakeweir import tasks
from lakeweir.sinks.catalog import Catalog
from lakeweir.sinks.committed import CommittedTable
from lakeweir.sinks.moves import MoveJournal

_FAILURE_POINTS = {
    "publish": (MoveJournal, "publish"),
    "files": (tasks, "for_each"),
    "commit": (CommittedTable, "_publish"),
    "register": (Catalog, "register"),
    "close": (MoveJournal, "close"),
}


@contextmanager
def stopped_at(step, occurrence=1):
    """Inject an ``InterruptedError`` at the given occurrence of a step and assert that the block raises it.

    The ``files`` step fails after processing one file. The ``close`` step fails after the run has done all its work.
    """
    target, attribute = _FAILURE_POINTS[step]
    original, calls = getattr(target, attribute), []

    def inject_failure(*args, **kwargs):
        calls.append(step)
        if len(calls) != occurrence:
            return original(*args, **kwargs)
        if step == "files":
            original(args[0].limit(1), args[1])
        elif step == "close":
            args[0].after(args[1])
        raise InterruptedError(step)

    with patch.object(target, attribute, inject_failure), pytest.raises(
        InterruptedError
    ):
        yield
