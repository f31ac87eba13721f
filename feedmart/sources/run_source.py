"""`spark.readStream.format("fetch_runs")`: a stream of the fetch runs that are due.

Each row is the number of a run. The stream's checkpoint keeps how far it has
come, so a job that starts again gets the runs since then, and the run that it
was stopped in.

Options:
  runs     number of recorded runs; they are numbered from 1
  every    without `runs`: seconds between live runs, which are numbered by
           the clock; a first start has one run due
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class RunRange(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


class RunReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.runs = int(options["runs"]) if "runs" in options else None
        self.every = float(options.get("every", 86_400))

    def _due(self) -> int:
        return int(time.time() // self.every) if self.runs is None else self.runs

    def initialOffset(self) -> dict:
        return {"run": self._due() - 1 if self.runs is None else 0}

    def latestOffset(self) -> dict:
        return {"run": self._due()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [RunRange(start["run"], end["run"])]

    def read(self, partition: RunRange) -> Iterator[tuple]:
        for run in range(partition.start + 1, partition.end + 1):
            yield (run,)


class RunSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fetch_runs"

    def schema(self) -> str:
        return "run bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return RunReader(dict(self.options))


def due_runs(spark: SparkSession, **options: str) -> DataFrame:
    """The stream of due runs, with the options of this source."""
    spark.dataSource.register(RunSource)
    reader = spark.readStream.format("fetch_runs")
    for name, value in options.items():
        reader = reader.option(name, str(value))
    return reader.load()
