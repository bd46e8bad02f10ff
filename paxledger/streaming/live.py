"""Shared helpers for streaming jobs that maintain a continuously updated result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class LiveResult:
    """A running streaming ``query`` and a ``read`` function that returns its published output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_finished(self) -> DataFrame:
        self.query.awaitTermination()
        return self.read()


def checkpoint_path(folder: str) -> str:
    """Return a job's checkpoint path. Versions are batch IDs, so it must stay with the tables."""
    return f"{folder}/checkpoint"
