"""Base class for batch jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, kw_only=True)
class BatchJob(ABC):
    """A job that runs once. Each output is written atomically to a new directory, never overwriting existing data.

    `echo` is called with each line that the job reports.
    """

    echo: Callable[[str], None] = print

    @abstractmethod
    def run(self, spark: SparkSession) -> DataFrame:
        """Run the job and return its main result."""
