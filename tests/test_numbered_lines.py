"""Line numbers of text files that several tasks read."""

import random

import pytest

from ratecraft.plans.ingest import ingest_rating_lines
from ratecraft.sources.text import read_numbered_lines


@pytest.fixture
def tiny_blocks(spark):
    """Files are read in blocks of 64 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbers_run_on_from_block_to_block(spark, tiny_blocks, tmp_path):
    rng = random.Random(8)
    files = {"empty": "", "one": "x", "feed": "\n", "gap": "a\n\n\nb\r\n"}
    for n in range(4):
        files[f"long{n}"] = "\n".join("é" * rng.choice([0, 1, 5, 30, 90]) + str(k) for k in range(120)) + "\n" * (n % 2)
    (tmp_path / "below").mkdir()
    for name, text in files.items():
        (tmp_path / "below" / name).write_bytes(text.encode())
    found = {(r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in read_numbered_lines(spark, str(tmp_path)).collect()}
    wanted = set()
    for name, text in files.items():
        lines = text.split("\n")
        wanted |= {(name, k, line) for k, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)}
    assert found == wanted


def test_rating_files_are_ingested_from_a_folder(spark, tiny_blocks, small, tmp_path):
    lines = ["user::item::rating::ts"] + [f"{u}::7::4.5::1231200000" for u in range(40)] + ["1::7::9::1231200000", "0::7::4.5::1231200000"]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "day1.txt").write_text("\n".join(lines))
    stored = str(tmp_path / "stored")
    for _ in range(2):
        parsed = ingest_rating_lines(spark, small, stored, str(tmp_path / "files")).collect()
        assert sorted(r.line_no for r in parsed if not r.valid) == [1, 42] and len(parsed) == 43
        assert spark.read.parquet(stored).count() == 40
