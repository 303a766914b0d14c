"""Change logs of streaming aggregates are read from their newest snapshot on."""

import shutil

from pyspark.sql import functions as F

from hostlake.streaming import state


def test_snapshots_replace_older_batches(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for i in range(6):
        # Key 0 changes in every file, the others in one each; one key is null.
        rows = [(0, 1), (i, 10), (None, 1)]
        spark.createDataFrame(rows, "k long, n long").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("k long, n long").option("maxFilesPerTrigger", 1).parquet(source)
    totals = stream.groupBy("k").agg(F.sum("n").alias("n"))
    state.write_changelog(totals, out, str(tmp_path / "ck"), "totals", keys=["k"], snapshot_every=2).awaitTermination()

    expected = {0: 16, None: 6, **{i: 10 for i in range(1, 6)}}
    read = lambda: {r.k: r.n for r in state.read_changelog(spark, out, ["k"]).collect()}
    assert read() == expected
    newest = max(int(p.name.split("=")[1]) for p in (tmp_path / "out").glob("before=*"))
    assert newest == 4
    # A snapshot that was not finished is passed over.
    shutil.copytree(tmp_path / "out/before=2", tmp_path / "out/before=5", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert read() == expected
    # What is older than the newest snapshot may be gone.
    for old in range(newest):
        shutil.move(tmp_path / f"out/batch={old}", tmp_path / f"expired-{old}")
    assert read() == expected
