"""The declared assertions on the warehouse models, run as one summary.

The twelve assertions (eight not-null, three unique, one unique
combination) are data, not code: `DECLARED` lists them. They run on stored
tables, where a table's not-null group is a single scan, or are counted while
a table is written, so that a table need not be read again to be checked.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.config import FRESHNESS_LIMIT_HOURS, as_instant
from feedmart.operators import quality
from feedmart.plans.gold import MODELS_CTE

# (table, check, columns) in the order they are reported.
DECLARED = [
    ("posts_clean", "not_null", ("post_id",)),
    ("posts_clean", "not_null", ("community",)),
    ("posts_clean", "not_null", ("ingested_at",)),
    ("posts_clean", "unique", ("post_id",)),
    ("dim_date", "not_null", ("date_day",)),
    ("dim_date", "unique", ("date_day",)),
    ("dim_community", "not_null", ("community",)),
    ("dim_community", "unique", ("community",)),
    ("fct_daily_activity", "not_null", ("date_day",)),
    ("fct_daily_activity", "not_null", ("community",)),
    ("fct_daily_activity", "not_null", ("posts_count",)),
    ("fct_daily_activity", "unique_combination", ("date_day", "community")),
]

# (child table, child column, parent table, parent column)
RELATIONSHIPS = [
    ("fct_daily_activity", "date_day", "dim_date", "date_day"),
    ("fct_daily_activity", "community", "dim_community", "community"),
]

SUMMARY_COLUMNS = ["table_name", "check_name", "columns", "failures", "passed"]


def _summary_row(df: DataFrame, table: str, check: str, columns: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     F.lit(columns).alias("columns"), F.col("failures").cast("bigint"),
                     (F.col("failures") == 0).alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_checks(models: Mapping[str, DataFrame], tables: set[str] | None = None,
                    kinds: set[str] | None = None) -> DataFrame:
    """Run the declared assertions, optionally only those on `tables` or of `kinds`."""
    parts = []
    selected = [c for c in DECLARED
                if (tables is None or c[0] in tables) and (kinds is None or c[1] in kinds)]
    for table in dict.fromkeys(t for t, _, _ in selected):
        nn = [cols[0] for t, chk, cols in selected if t == table and chk == "not_null"]
        if nn:
            counts = quality.not_null_counts(models[table], table, nn)
            parts.append(counts.select(
                "table_name", F.lit("not_null").alias("check_name"),
                F.col("column_name").alias("columns"), "failures",
                (F.col("failures") == 0).alias("passed")))
    for table, check, cols in selected:
        if check == "not_null":
            continue
        fails = quality.unique_failures(models[table], cols, ignore_nulls=(check == "unique"))
        parts.append(_summary_row(fails, table, check, ",".join(cols)))
    return _union(parts)


def _declared_for(table: str) -> list[tuple[str, str, tuple[str, ...]]]:
    return [(f"check{i}", check, cols) for i, (t, check, cols) in enumerate(DECLARED) if t == table]


def count_failing_rows(table: str, df: DataFrame, seen: Observation) -> DataFrame:
    """The rows of `df`, which leave in `seen`, once written, their number and that of the rows failing each declared check."""
    out, counts = df, [F.count(F.lit(1)).alias("rows")]
    for name, check, cols in _declared_for(table):
        if check == "not_null":
            failing = F.col(cols[0]).isNull()
        else:
            out = quality.with_copies(out, cols, name)
            failing = F.col(name) > 1
            if check == "unique":
                failing &= F.col(cols[0]).isNotNull()
        counts.append(F.count_if(failing).alias(name))
    return out.observe(seen, *counts).select(*df.columns)


def checks_from_counts(table: str, seen: Mapping[str, int], stored: DataFrame) -> list[tuple[str, str, str, int, bool]]:
    """The declared checks of `table` as rows of `SUMMARY_COLUMNS`, from what `count_failing_rows` left.

    Only when there are repeated keys is the stored table read, to count each of them once.
    """
    rows = []
    for name, check, cols in _declared_for(table):
        failures = seen[name]
        if failures and check != "not_null":
            failures = quality.unique_failures(stored, cols, ignore_nulls=(check == "unique")).first()["failures"]
        rows.append((table, check, ",".join(cols), failures, failures == 0))
    return rows


def relationship_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The two referential checks from the fact to its dimensions."""
    parts = []
    for child, fk, parent, pk in RELATIONSHIPS:
        fails = quality.relationship_failures(models[child], fk, models[parent], pk)
        parts.append(fails.select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pk).alias("parent_column"),
            F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed")))
    return _union(parts)


def relationship_summary(models: Mapping[str, DataFrame]) -> DataFrame:
    r = relationship_checks(models)
    return r.select(F.col("child_table").alias("table_name"),
                    F.lit("relationships").alias("check_name"),
                    F.col("child_column").alias("columns"), "failures", "passed")


def freshness_check(bronze: DataFrame, as_of: datetime | None = None,
                    hours: int = FRESHNESS_LIMIT_HOURS, column: str = "ingested_at",
                    partition_column: str | None = None) -> DataFrame:
    """One row: as_of, cnt, passed. `as_of` defaults to the current time."""
    at = F.lit(as_instant(as_of)) if as_of is not None else F.current_timestamp()
    return quality.freshness(bronze, at, hours, column, partition_column)


def freshness_summary(bronze: DataFrame, as_of: datetime | None = None,
                      hours: int = FRESHNESS_LIMIT_HOURS) -> DataFrame:
    f = freshness_check(bronze, as_of, hours)
    return f.select(F.lit("listing_envelopes").alias("table_name"),
                    F.lit("freshness").alias("check_name"),
                    F.lit("ingested_at").alias("columns"),
                    F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures"),
                    F.col("passed"))


def quality_summary(models: Mapping[str, DataFrame], bronze: DataFrame,
                    as_of: datetime | None = None) -> DataFrame:
    """Twelve declared assertions, two relationships and bronze freshness."""
    return _union([declared_checks(models), relationship_summary(models),
                   freshness_summary(bronze, as_of)])


def check_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    s = declared_checks(models, kinds={"not_null"})
    return s.select("table_name", F.col("columns").alias("column_name"), "failures", "passed")


def check_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    s = declared_checks(models, kinds={"unique"})
    return s.select("table_name", F.col("columns").alias("column_name"), "failures", "passed")


def check_unique_combination(models: Mapping[str, DataFrame]) -> DataFrame:
    s = declared_checks(models, kinds={"unique_combination"})
    return s.select("table_name", "columns", "failures", "passed")


class CheckFailed(RuntimeError):
    """Raised when a check that gates the flow does not pass."""


def raise_if_stale(freshness: DataFrame) -> DataFrame:
    """Run the freshness check and raise `CheckFailed` when it did not pass.

    Only the single summary row reaches the driver.
    """
    row = freshness.first()
    if row is None or not row["passed"]:
        raise CheckFailed(f"no bronze envelope ingested in the limit before {row and row['as_of']}")
    return freshness


# Reference SQL (DuckDB) for the checks on the built models, used by tests.
_M = "WITH " + MODELS_CTE

CHECK_NOT_NULL_SQL = _M + """
SELECT 'posts_clean' AS table_name, 'post_id' AS column_name, count(*) FILTER (WHERE post_id IS NULL) AS failures FROM posts_clean
UNION ALL SELECT 'posts_clean', 'community', count(*) FILTER (WHERE community IS NULL) FROM posts_clean
UNION ALL SELECT 'posts_clean', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM posts_clean
UNION ALL SELECT 'dim_date', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM dim_date
UNION ALL SELECT 'dim_community', 'community', count(*) FILTER (WHERE community IS NULL) FROM dim_community
UNION ALL SELECT 'fct_daily_activity', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM fct
UNION ALL SELECT 'fct_daily_activity', 'community', count(*) FILTER (WHERE community IS NULL) FROM fct
UNION ALL SELECT 'fct_daily_activity', 'posts_count', count(*) FILTER (WHERE posts_count IS NULL) FROM fct
"""

CHECK_UNIQUE_SQL = _M + """
SELECT 'posts_clean' AS table_name, 'post_id' AS column_name,
       (SELECT count(*) FROM (SELECT post_id FROM posts_clean WHERE post_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_date', 'date_day',
       (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_community', 'community',
       (SELECT count(*) FROM (SELECT community FROM dim_community WHERE community IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""

CHECK_UNIQUE_COMBINATION_SQL = _M + """
SELECT 'fct_daily_activity' AS table_name, 'date_day,community' AS columns,
       (SELECT count(*) FROM (SELECT date_day, community FROM fct GROUP BY ALL HAVING count(*) > 1)) AS failures
"""

CHECK_RELATIONSHIPS_SQL = _M + """
SELECT 'fct_daily_activity' AS child_table, 'date_day' AS child_column, 'dim_date' AS parent_table,
       'date_day' AS parent_column,
       (SELECT count(*) FROM fct WHERE date_day IS NOT NULL
          AND date_day NOT IN (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL)) AS failures
UNION ALL SELECT 'fct_daily_activity', 'community', 'dim_community', 'community',
       (SELECT count(*) FROM fct WHERE community IS NOT NULL
          AND community NOT IN (SELECT community FROM dim_community WHERE community IS NOT NULL))
"""


def _with_passed(sql: str, cols: str) -> str:
    return f"SELECT {cols}, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ({sql})"


CHECK_NOT_NULL_SQL = _with_passed(CHECK_NOT_NULL_SQL, "table_name, column_name")
CHECK_UNIQUE_SQL = _with_passed(CHECK_UNIQUE_SQL, "table_name, column_name")
CHECK_UNIQUE_COMBINATION_SQL = _with_passed(CHECK_UNIQUE_COMBINATION_SQL, "table_name, columns")
CHECK_RELATIONSHIPS_SQL = _with_passed(
    CHECK_RELATIONSHIPS_SQL, "child_table, child_column, parent_table, parent_column")

TEST_MODELS_SQL = f"""
SELECT table_name, 'not_null' AS check_name, column_name AS columns, failures, passed FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT table_name, 'unique', column_name, failures, passed FROM ({CHECK_UNIQUE_SQL})
UNION ALL SELECT table_name, 'unique_combination', columns, failures, passed FROM ({CHECK_UNIQUE_COMBINATION_SQL})
"""

# Freshness at the newest ingest in bronze, the default instant of the jobs.
CHECK_FRESHNESS_SQL = """
SELECT m AS as_of, cnt, cnt > 0 AS passed FROM (
  SELECT max(ingested_at) AS m,
         count(*) FILTER (WHERE ingested_at >= (SELECT max(ingested_at) FROM listing_envelopes)
                                              - INTERVAL 26 HOUR) AS cnt
  FROM listing_envelopes)
"""

QUALITY_SUMMARY_SQL = TEST_MODELS_SQL + f"""
UNION ALL SELECT child_table, 'relationships', child_column, failures, passed FROM ({CHECK_RELATIONSHIPS_SQL})
UNION ALL SELECT 'listing_envelopes', 'freshness', 'ingested_at',
       CASE WHEN passed THEN 0 ELSE 1 END, passed FROM ({CHECK_FRESHNESS_SQL})
"""
