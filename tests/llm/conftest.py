"""Fixtures for small document tables and for limits that partition them like a large corpus."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reelkin.llm.blocks import BLOCK_BYTES
from reelkin.llm.repeats import HOT_ANCHOR_THRESHOLD
from tests.conftest import STRESS_CONF
from tests.llm.failures import fail_first_attempts
from tests.llm.samples import CONFLICTING_COLUMNS


@pytest.fixture
def documents(table: Callable) -> Callable[[list], DataFrame]:
    """Build documents from ``(doc_id, text[, lang])`` rows, with extra columns whose names operators also use."""

    def build_documents(rows: list) -> DataFrame:
        docs_df = table(
            "doc_id long, text string, lang string", [(*row, "en")[:3] for row in rows]
        )
        return docs_df.selectExpr(
            "*",
            "string(NULL) AS source",
            "bigint(length(text)) AS n_chars",
            *CONFLICTING_COLUMNS
        )

    return build_documents


@pytest.fixture
def tiny_blocks(configure: Callable[[dict], None]) -> None:
    configure({**STRESS_CONF, BLOCK_BYTES.key: 3000, HOT_ANCHOR_THRESHOLD.key: 6})


@pytest.fixture(params=["default", "tiny_blocks"])
def any_blocks(request: pytest.FixtureRequest) -> None:
    if request.param != "default":
        request.getfixturevalue(request.param)


@pytest.fixture
def lose_tasks(
    monkeypatch: pytest.MonkeyPatch, tmp_path: Path
) -> Iterator[Callable[[], None]]:
    """Yield a callable that makes tasks fail their first attempt. Teardown asserts that at least one failed."""
    failure_marker = tmp_path / "a-task-was-lost"
    yield lambda: fail_first_attempts(monkeypatch, failure_marker)
    assert failure_marker.exists()
