import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from filmflow.streaming import  windows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _line(url, when="01/Jan/2024:00:00:00 +0000", status_code=200):
    """A made-up access log line (documentation address range) for the tests."""
    return f'192.0.2.1 - - [{when}] "GET {url} HTTP/1.1" {status_code} 5 "-" "ua"'


def _brute_windows(events, size=300):
    """Count per (window start, url) by direct enumeration of every window holding an event."""
    from collections import Counter

    counts = Counter()
    for url, second in events:
        for w in range(second - size + 1, second + 1):
            counts[(w, url)] += 1
    return counts


def test_only_urls_that_may_lead_are_ranked(spark):
    steady = [(0, 299, f"/{i}", 5 + i, 0) for i in range(3)]
    rare = [(10, 20, "/tied", 6, 0), (30, 40, "/rare", 5, 0), (300, 310, "/alone", 1, 1)]
    runs = spark.createDataFrame(steady + rare, "first_start long, last_start long, key string, count long, block long")
    assert {r.key for r in windows.leading_runs(runs, 2).collect()} == {"/1", "/2", "/tied", "/alone"}
