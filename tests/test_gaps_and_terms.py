"""Capture gaps and rising terms on small made-up runs and titles."""

from feedmart.plans import capture, terms
from fixtures import bronze, envelope, ts


def run(run_id, at, *created, community="News", missing=0):
    children = [{"id": str(c), "created_utc": c} for c in created] + [{"id": "x"}] * missing
    return envelope(run_id, at, community, children)


# Listings are full at five posts.
RUNS = [
    run("a", "2024-01-02T06:00:00+00:00", 100, 101, 102, 103, 104),
    run("b", "2024-01-02T07:00:00+00:00", 110, 111, 112, 113, 114),                       # a gap on the same day
    run("c", "2024-01-03T06:00:00+00:00", 114, 115, 116, 117, 118, community="news"),     # reaches back
    run("d", "2024-01-05T06:00:00+00:00", 130, 131, missing=3),                           # a gap; posts without time count as posts
    run("e", "2024-01-06T06:00:00+00:00", 200, 201),                                      # not full
    run("f", "2024-01-07T06:00:00+00:00", 150, 151, 152, 153, 154),                       # older than what was seen
    run("g", "2024-01-07T06:00:00+00:00", 900, 901, 902, 903, 904, community="first"),    # nothing before
    envelope("h", "2024-01-08T06:00:00+00:00", "news", raw={"message": "no listing"}),
]


def test_gaps(spark):
    def found(rows):
        return sorted((r.run_id, r.community, r.gap_start.timestamp(), r.gap_end.timestamp(), r.gap_seconds)
                      for r in capture.capture_gaps(bronze(spark, rows)).collect())

    want = [("b", "news", 104, 110, 6), ("d", "news", 118, 130, 12)]
    assert found(RUNS) == want
    assert found(RUNS[::-1] + RUNS) == want


def test_terms_count_once_a_post_and_quiet_weeks_count_as_weeks(spark):
    posts = [("2024-01-01T00:00:00+00:00", "Café CAFÉ, 5-a"), ("2024-01-07T23:00:00+00:00", "café"),
             ("2024-01-29T00:00:00+00:00", "café"), ("2024-02-05T00:00:00+00:00", "café"), ("2024-02-05T00:00:00+00:00", None)]
    df = spark.createDataFrame([(ts(at), title) for at, title in posts], "created_ts timestamp, title string")
    got = [tuple(r) for r in terms.trending_terms(df).orderBy("iso_year", "iso_week", "rank").collect()]
    assert got == [(2024, 1, 1, "café", 2, 0, 2.0), (2024, 1, 2, "5", 1, 0, 1.0), (2024, 1, 3, "a", 1, 0, 1.0),
                   (2024, 5, 1, "café", 1, 2, 1 / 3), (2024, 6, 1, "café", 1, 1, 0.5)]
