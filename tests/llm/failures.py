"""Fault injection that simulates executor loss by failing tasks after they process their input."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData, PandasCogroupedOps
from pyspark.sql.classic.dataframe import DataFrame


def fail_first_attempts(monkeypatch: pytest.MonkeyPatch, failure_marker: Path) -> None:
    """Make every ``mapInArrow`` and ``applyInArrow`` task fail once. Each failure touches ``failure_marker``."""

    def fail_once(result=None):
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("a failure made up for the test")
        return result

    def wrap_batch_udf(func):
        def wrapper(batches):
            yield from func(batches)
            fail_once()

        return wrapper

    def patch_method(cls, name, wrap):
        original = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda self, func, schema: original(self, wrap(func), schema)
        )

    patch_method(DataFrame, "mapInArrow", wrap_batch_udf)
    patch_method(
        GroupedData, "applyInArrow", lambda func: lambda group: fail_once(func(group))
    )
    patch_method(
        PandasCogroupedOps,
        "applyInArrow",
        lambda func: lambda left, right: fail_once(func(left, right)),
    )
