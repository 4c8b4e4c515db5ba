"""The result type returned by jobs."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("reelkin.jobs")


@dataclass(frozen=True)
class Outcome:
    """A job's output rows, read back from storage, and its summary metrics. The metrics are logged on creation."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.report:
            log.info("%s", self.report)
