"""Rolling distinct-user counts against a brute-force count on random activity."""

import datetime as dt
import random

from socialpulse.operators.activity import _counts_on, rolling_distinct_users


def test_rolling_counts_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2025, 1, 1)
    pairs = set()
    for user in range(40):
        for _ in range(rng.randint(1, 12)):
            pairs.add((f"u{user}", start + dt.timedelta(days=rng.randint(0, 90))))
    user_dates = spark.createDataFrame(sorted(pairs), "user_id string, ts_date date")
    all_dates = [start + dt.timedelta(days=i) for i in range(0, 100)]
    dates = spark.createDataFrame([(d,) for d in all_dates], "ts_date date")
    for days in (1, 7, 28):
        got = {r.ts_date: r.n for r in _counts_on(dates, rolling_distinct_users(user_dates, days, "n"), "n").collect()}
        for d in all_dates:
            want = len({u for u, x in pairs if d - dt.timedelta(days=days - 1) <= x <= d})
            assert got[d] == want, (days, d)
