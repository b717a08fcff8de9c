"""Check the query plan of every action and write the library runs, not just the DataFrame it returns."""

import inspect
import traceback
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_ACTIONS = ("collect", "count", "isEmpty", "toArrow")

_recording: ContextVar[list[str] | None] = ContextVar("recording", default=None)


def check_plan(frame: DataFrame) -> None:
    """Assert that no unscalable operators are used. Check the executed plan, since subqueries appear only there."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
    if (plans := _recording.get()) is not None:
        plans.append(plan)


def scanned_files(frame: DataFrame) -> set[Path]:
    """Return the files read after partition pruning. The DataFrame must have at most one scan."""
    scan = frame._jdf.queryExecution().sparkPlan().collectLeaves().head()
    if not scan.nodeName().startswith("Scan parquet"):
        return set()
    partitions = scan.inputRDD().partitions()
    return {
        Path(file.toPath().toUri().getPath())
        for partition in partitions
        for file in partition.files()
    }


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Yield a list that collects the query plans checked inside the ``with`` block."""
    token = _recording.set(plans := [])
    try:
        yield plans
    finally:
        _recording.reset(token)


def install_plan_checks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch DataFrame actions and writes to check the query plan when called from library code."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(frame: DataFrame):
            if any(
                caller.f_globals.get("__name__", "").startswith("tillwise.")
                for caller, _ in traceback.walk_stack(inspect.currentframe())
            ):
                check_plan(frame)
            return action(frame)

        return wrapper

    for name in _ACTIONS:
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
