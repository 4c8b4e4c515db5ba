"""Fault injection for restart tests: fail a job immediately after one of its writes commits."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from reelkin.sources.stored import StoredTable


@contextmanager
def stop_after_writing(table_name: str = "") -> Iterator[None]:
    """Raise after the first write to a table whose path ends with `table_name`, and assert that the block fails."""

    def inject_failure(write):
        def write_then_fail(table, *args):
            result = write(table, *args)
            if table.path.endswith(table_name):
                raise RuntimeError("stopped on purpose")
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "add", inject_failure(StoredTable.add))
        patch.setattr(StoredTable, "replace", inject_failure(StoredTable.replace))
        yield
