"""Weekly summaries against exact counts of the same weeks."""

import datetime
import random

from ratecraft.operators.weekly_sketches import add_ratings, span_counts, store_summaries, summarise_weeks

SPANS = [1, 4, 13]
SCHEMA = "user_id long, item_id long, genres string, rating double, week date"


def made_up_ratings(seed, weeks, n=4000):
    rng = random.Random(seed)
    tags = [None, "", "null", "Drama", "drama", "Action|Drama"]
    first = datetime.date(2001, 1, 7)
    return [
        (rng.randrange(900), rng.randrange(300), rng.choice(tags), rng.randint(1, 10) / 2,
         first + datetime.timedelta(weeks=rng.choice(weeks)))
        for _ in range(n)
    ]


def check(found, rows):
    weeks = {r[4] for r in rows}
    assert {(r.week, r.span) for r in found} == {(w, s) for w in weeks for s in SPANS} and len(found) == len(weeks) * len(SPANS)
    for r in found:
        held = [x for x in rows if r.week - datetime.timedelta(weeks=r.span - 1) <= x[4] <= r.week]
        assert r.n == len(held) and abs(r["mean"] - sum(x[3] for x in held) / len(held)) < 1e-9
        for estimate, column in ((r.users, 0), (r["items"], 1), (r.combinations, 2)):
            exact = len({x[column] for x in held})
            assert abs(estimate - exact) <= max(1, 0.02 * exact)


def test_spans_match_exact_counts_and_new_ratings_touch_their_weeks_only(spark, tmp_path):
    rows = made_up_ratings(1, [0, 1, 2, 5, 12, 13, 14, 30, 31, 44])
    path = str(tmp_path / "weeks")
    store_summaries(summarise_weeks(spark.createDataFrame(rows, SCHEMA)), path)
    check(span_counts(spark.read.parquet(path), SPANS).collect(), rows)

    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "weeks").glob("week=*/*.parquet")}
    new = made_up_ratings(2, [14, 45], 500)
    add_ratings(spark, spark.createDataFrame(new, SCHEMA), path, str(tmp_path / "staging"))
    check(span_counts(spark.read.parquet(path), SPANS).collect(), rows + new)
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "weeks").glob("week=*/*.parquet")}
    kept = {p for p in before if after.get(p) == before[p]}
    assert len(kept) == len(before) - len([p for p in before if p.parent.name == "week=2001-04-15"])


def test_no_ratings_give_no_weeks(spark):
    assert span_counts(summarise_weeks(spark.createDataFrame([], SCHEMA)), SPANS).count() == 0
