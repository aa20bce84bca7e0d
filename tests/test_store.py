"""The rating store gives the same ratings in whatever order files and events arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.plans import ingest, store
from ratecraft.session import new_path

DAY = 1_231_200_000


def text_file(folder, name: str, lines: list[str]) -> str:
    (folder / name).mkdir()
    (folder / name / "part.dat").write_text("\n".join(lines) + "\n")
    return str(folder / name)


def state(spark, path: str) -> set:
    return {tuple(r) for r in store.titled_ratings(spark, path).collect()}


def test_order_of_arrival_and_reruns_do_not_matter(spark, tmp_path):
    # Made-up ratings: user 1 deletes item 10 after an old rating of it that arrives late.
    old = text_file(tmp_path, "old", [f"1::10::4::{DAY}", f"1::11::3.5::{DAY}", f"2::10::9::{DAY}", "userId::movieId"])
    new = text_file(tmp_path, "new", [f"1::11::2::{DAY + 50}\r", f"1::11::2::{DAY + 50}", f"2::12::5::{DAY}"])
    items = text_file(tmp_path, "items", ["12::New (2009)::Drama", "12::Other (2009)::War", "x::No id::War", "10::Known::War"])
    feed = spark.createDataFrame(
        [(1, 1, 10, None, DAY + 9, "delete"), (2, 3, 10, 4.5, DAY, "upsert"), (3, 3, 10, 7.0, DAY + 9, "upsert")],
        "event_id long, user_id long, item_id long, rating double, ts long, op string",
    ).withColumn("received_at", F.timestamp_seconds(F.col("ts") + 60))
    catalogue = spark.createDataFrame([(10, "First (1999)", "Crime")], "item_id long, title string, genres string")
    want = {
        (1, 11, 2.0, DAY + 50, None, None),
        (2, 12, 5.0, DAY, "New (2009)", "Drama"),
        (3, 10, 4.5, DAY, "First (1999)", "Crime"),
    }
    steps = [{"rating_files": old}, {"rating_files": new}, {"feed": feed}]
    for order in ([0, 1, 2], [2, 1, 0]):
        path = new_path(spark, "store")
        for _ in range(2):
            for k in order:
                store.update_ratings(spark, path, **steps[k])
            store.update_catalogue(spark, path, catalogue, items)
            assert state(spark, path) == want
            sizes = [spark.read.parquet(f"{path}/{t}").count() for t in ("states", "catalogue")]
            refused = [spark.read.parquet(f"{path}/rejected_{t}").count() for t in ("lines", "items", "events")]
            assert refused == [2, 1, 1]
            assert sizes[1] == 2
        assert sizes[0] == (6 if order[0] == 0 else 4)  # the second pass added no state


def test_ingest_jobs_extend_stored_tables_once(spark, small):
    ratings, catalogue = new_path(spark, "ratings"), new_path(spark, "catalogue")
    spark.read.parquet(f"{small}/catalogue.parquet").write.parquet(catalogue)
    sizes = []
    for _ in range(2):
        ingest.ingest_rating_lines(spark, small, ratings)
        ingest.ingest_catalogue_lines(spark, small, catalogue)
        sizes.append([spark.read.parquet(p).count() for p in (ratings, catalogue)])
    assert sizes[0] == sizes[1]
    assert sizes[0][0] > 0
    assert sizes[0][1] > spark.read.parquet(f"{small}/catalogue.parquet").count()
