"""Tables kept in parts: what readers see before, during and after changes."""

from pyspark.sql import functions as F

from feedmart.plans.parts import PartedTables

SCHEMA = "n int, day string"


def test_parts_change_together(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    rows = lambda *found: spark.createDataFrame(found, SCHEMA)
    read = lambda table="t", **k: sorted(map(tuple, tables.read(table, SCHEMA, **k).collect()), key=str)
    assert read() == [] and tables.current() == {}
    tables.switch(tables.write("t", rows((1, "a"), (2, "b"), (3, None)), F.col("day")) | tables.write("u", rows((9, "a")), F.col("day")))
    assert read() == [(1, "a"), (2, "b"), (3, None)] and read(names=["a", "none"]) == [(1, "a"), (3, None)]
    old = tables.current()
    new = tables.write("t", rows((4, "b"), (4, "b")), F.col("day"))
    assert read() == [(1, "a"), (2, "b"), (3, None)]
    tables.switch(new | {("t", "a"): None})
    assert read() == [(3, None), (4, "b"), (4, "b")] and read("u") == [(9, "a")]
    assert read(parts=old) == [(1, "a"), (2, "b"), (3, None)]        # a reader that began earlier
    assert PartedTables(spark, str(tmp_path)).remove_replaced() == 0
    assert tables.remove_replaced() == 2
    assert read() == [(3, None), (4, "b"), (4, "b")]


def test_half_written_state_is_ignored(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    tables.switch(tables.write("t", spark.createDataFrame([(1, "a")], SCHEMA), F.col("day")))
    (tmp_path / "states" / f"{2:012d}" / "_temporary").mkdir(parents=True)
    assert tables.read("t", SCHEMA).count() == 1
    tables.switch(tables.write("t", spark.createDataFrame([(2, "b")], SCHEMA), F.col("day")))
    assert tables.read("t", SCHEMA).count() == 2
