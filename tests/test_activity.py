"""Weekly summaries and error intervals as whole jobs on the test tables."""

import random

import pytest
from ratecraft.plans import activity
from ratecraft.plans.common import ENRICHED_CTE

from sqlcheck import duck

# Exact counts for the same weeks and spans.
SPANS_SQL = ENRICHED_CTE + """
SELECT w.week, s.span, count(*) AS n, avg(e.rating) AS mean, count(DISTINCT e.user_id) AS users,
       count(DISTINCT e.item_id) AS items, count(DISTINCT e.genres) + max(CAST(e.genres IS NULL AS INTEGER)) AS combinations
FROM (SELECT DISTINCT week FROM enriched) w CROSS JOIN (SELECT unnest([1, 4, 13, 52]) AS span) s
JOIN enriched e ON e.week <= w.week AND e.week > w.week - CAST(7 * s.span AS INTEGER)
GROUP BY ALL"""


def test_spans_of_weeks_are_near_exact_counts(spark, odd):
    found = {(r.week, r.span): tuple(r)[2:] for r in activity.weekly_sketches(spark, odd).collect()}
    wanted = {(r[0], r[1]): r[2:] for r in duck(odd).execute(SPANS_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    for key, (n, mean, *counts) in wanted.items():
        assert found[key][0] == n and found[key][1] == pytest.approx(mean)
        assert all(abs(a - b) <= max(1, 0.02 * b) for a, b in zip(found[key][2:], counts))
