"""Tables kept in parts, of which any number are replaced at once.

Replacing a folder in place would leave readers, or a restart, with half a
table. So a part is always written to a new folder, and one small record names
the folders that are current:

    <root>/parts/<write>/part=<name>/...      the data
    <root>/states/<number>/                   table, part and folder of everything current

Readers take the state with the highest number. A new state appears by the
rename of a single file, so a stop at any write leaves the old tables or the
new ones, whole. Several tables may share a root, and then change together.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.config import file_system, holds_data

PART = "part"
# The part of rows whose part column is NULL.
NO_VALUE = "none"

Part = tuple[str, str]
STATE = pa.schema([("table_name", pa.string()), ("part", pa.string()), ("folder", pa.string())])


@dataclass
class PartedTables:
    """The tables below `root`, written by one job at a time and read by any number.

    Parts are named by short plain text, such as days or numbers.
    """

    spark: SparkSession
    root: str
    written: set[str] = field(default_factory=set)

    def current(self) -> dict[Part, str]:
        """The folder of each current part, by table and part."""
        number = self._state()
        if not number:
            return {}
        return {(r.table_name, r.part): r.folder for r in self.spark.read.parquet(self._state_path(number)).collect()}

    def _state_path(self, number: int) -> str:
        return f"{self.root}/states/{number:012d}"

    def _state(self) -> int:
        """The number of the newest whole state, 0 before the first."""
        system, folder = file_system(self.spark, f"{self.root}/states")
        names = [s.getPath().getName() for s in system.listStatus(folder)] if system.exists(folder) else []
        return next((int(n) for n in sorted(names, reverse=True) if n.isdigit() and holds_data(self.spark, self._state_path(int(n)))), 0)

    def write(self, table: str, rows: DataFrame, part: Column) -> dict[Part, str]:
        """Write `rows` to new folders, one for each value of `part`; readers don't see them yet."""
        folder, found = f"{self.root}/parts/{uuid.uuid4().hex}", Observation()
        named = rows.withColumn(PART, F.coalesce(part.cast("string"), F.lit(NO_VALUE)))
        named.observe(found, F.collect_set(PART).alias("parts")).write.partitionBy(PART).parquet(folder)
        new = {(table, p): f"{folder}/{PART}={p}" for p in found.get["parts"]}
        self.written |= set(new.values())
        return new

    def switch(self, *changes: Mapping[Part, str | None]) -> None:
        """Make the given folders current, all at once; None takes a part away.

        Further changes follow one after another, each as a state of its own.
        """
        number, parts = self._state(), self.current()
        for number, change in enumerate(changes, number + 1):
            parts = {part: folder for part, folder in (parts | dict(change)).items() if folder is not None}
            self._write_state(number, parts)

    def _write_state(self, number: int, parts: Mapping[Part, str]) -> None:
        """Write a state, a few rows, without a Spark job; readers ignore the file until it has its final name."""
        rows = pa.table({"table_name": [t for t, _ in parts], "part": [p for _, p in parts], "folder": list(parts.values())}, schema=STATE)
        content = pa.BufferOutputStream()
        pq.write_table(rows, content)
        system, unfinished = file_system(self.spark, f"{self._state_path(number)}/_unfinished")
        file = system.create(unfinished, True)
        file.write(content.getvalue().to_pybytes())
        file.close()
        if not system.rename(unfinished, file_system(self.spark, f"{self._state_path(number)}/state.parquet")[1]):
            raise OSError(f"cannot write {self._state_path(number)}")

    def read(self, table: str, schema: str, parts: Mapping[Part, str] | None = None, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of `table`, of all its parts or of those in `names`, by default as they are now."""
        found = self.current() if parts is None else parts
        wanted = None if names is None else set(names)
        folders = [f for (t, p), f in found.items() if t == table and f and (wanted is None or p in wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def remove_replaced(self) -> int:
        """Delete the folders that this object wrote and that are no longer current; returns how many.

        Folders of earlier runs are left to the owner of the storage, and so are readers' old states.
        """
        gone = self.written - set(self.current().values())
        for path in gone:
            system, folder = file_system(self.spark, path)
            system.delete(folder, True)
        self.written -= gone
        return len(gone)
