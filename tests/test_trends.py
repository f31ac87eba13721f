"""Row-based trends over a gappy series, and calendar edge days."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedmart.functions.calendar import calendar_attributes
from feedmart.plans import gold

DAYS = [1, 2, 3, 4, 10, 11, 12, 13, 25]


def test_window_frames(spark):
    daily = spark.createDataFrame(
        [(date(2024, 1, d), "c", n + 1) for n, d in enumerate(DAYS)],
        "date_day date, community string, posts_count bigint")
    rows = gold.with_trends(daily).orderBy("date_day").collect()
    assert [r.posts_dod_change for r in rows] == [None, 1, 1, 1, 1, 1, 1, 1, 1]
    assert [r.posts_7d_avg for r in rows] == pytest.approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6])
    assert [r.posts_vs_7d_avg for r in rows] == pytest.approx([0, 0.5, 1, 1.5, 2, 2.5, 3, 3, 3])


@pytest.mark.parametrize("day,dow,name,week,year,ym,weekend", [
    (date(2021, 1, 3), 1, "Sunday", 53, 2020, "2021-01", True),
    (date(2023, 1, 1), 1, "Sunday", 52, 2022, "2023-01", True),
    (date(2024, 2, 29), 5, "Thursday", 9, 2024, "2024-02", False),
    (date(2024, 12, 30), 2, "Monday", 1, 2025, "2024-12", False),
])
def test_calendar_edges(spark, day, dow, name, week, year, ym, weekend):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(*calendar_attributes(F.col("d"))).first()
    assert (r.day_of_week, r.day_name, r.iso_week, r.iso_year, r.year_month, r.is_weekend) == \
        (dow, name, week, year, ym, weekend)
