"""Periods in which something is open, against a walk over the spans in plain Python."""

import datetime as dt
import random

from dishflow.plans.activity import open_periods


def test_open_periods_equal_a_walk_over_the_spans(spark):
    draw, start = random.Random(3), dt.datetime(2025, 1, 30)
    spans = []  # made up for this test: many touch, repeat or cross midnight and the end of the month
    for who in "abc":
        for _ in range(60):
            opened = start + dt.timedelta(hours=draw.randrange(24 * 12))
            spans.append((who, opened, opened + dt.timedelta(hours=draw.choice([1, 1, 2, 3, 30]))))
    want = []
    for who in "abc":
        own = sorted(s[1:] for s in spans if s[0] == who)
        groups = []
        for opened, closed in own:
            if groups and opened <= max(c for _, c in groups[-1]):
                groups[-1].append((opened, closed))
            else:
                groups.append([(opened, closed)])
        want += [(who, g[0][0], max(c for _, c in g), len(g), max(sum(o <= t < c for o, c in g) for t, _ in g)) for g in groups]
    found = open_periods(spark.createDataFrame(spans, "k string, a timestamp_ntz, b timestamp_ntz"), "k", "a", "b")
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 10
    assert open_periods(spark.createDataFrame([], "k string, a timestamp_ntz, b timestamp_ntz"), "k", "a", "b").count() == 0
