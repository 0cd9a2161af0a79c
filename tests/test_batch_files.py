"""Small CSV files of numbered batches: sizes, what readers see, and waiting for a large batch."""

from __future__ import annotations

import glob
from types import SimpleNamespace

from pyspark.sql import functions as F

from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.batch_files import BatchFiles
from orderlake.sources.landing import RawTable
from orderlake.streaming import landing


def made_up_records(spark, n: int):
    """Made-up records with a quote, a comma and a line break in each name."""
    name = F.concat(F.lit('a "b",\n'), F.col("id").cast("string"))
    return spark.range(0, n, 1, 3).select(*[(name if c == "customer_name" else F.lit(None).cast("string")).alias(c) for c in ORDER_FIELDS])


def test_readers_see_complete_batches_only(spark, tmp_path):
    root = str(tmp_path / "landing")
    files, rows = BatchFiles(spark, root), made_up_records(spark, 100)
    assert files.write(rows, 0, "day=01", max_rows=8) == {"files": 15, "records": 100}
    written = glob.glob(f"{root}/day=01/*.csv")
    assert len(written) == 15
    # A made-up leftover of a batch that stopped half-way.
    with open(written[0]) as done, open(f"{root}/day=01/stopped-00000000.csv", "w") as left:
        left.write(done.read())
    assert sorted(map(str, files.read().select(*ORDER_FIELDS).collect())) == sorted(map(str, rows.collect()))
    assert max(r["records"] for r in landing.landed_file_sizes(spark, root).collect()) == 8
    # A batch written again takes the place of its first copy; a load skips what is not complete, too.
    files.write(rows, 0, "day=01", max_rows=8)
    assert files.read().count() == 100
    assert RawTable(spark, str(tmp_path / "raw")).load_new(root, str(tmp_path / "load")) == {"files": 15, "rows": 100, "rejected": 0}


def test_tasks_can_write_to_folders_of_their_own(spark, tmp_path):
    files, rows = BatchFiles(spark, str(tmp_path / "landing")), made_up_records(spark, 100)
    assert files.write(rows, 0, "batch_id=0", max_rows=8, folder_per_task=True) == {"files": 15, "records": 100}
    assert len(glob.glob(f"{tmp_path}/landing/batch_id=0/*")) == 3
    assert sorted(map(str, files.read().select(*ORDER_FIELDS).collect())) == sorted(map(str, rows.collect()))


def test_one_task_reads_many_files(spark, tmp_path):
    files, rows = BatchFiles(spark, str(tmp_path / "landing")), made_up_records(spark, 400)
    assert files.write(rows, 0, "day=01", max_rows=1)["files"] == 400
    assert files.read().rdd.getNumPartitions() == 1
    assert files.read().count() == 400
    assert sorted(r["file"] for r in files.names().collect()) == sorted(r["file"] for r in files.bodies().collect())


def test_a_load_reads_each_landed_file_once(spark, tmp_path):
    opened = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(key):
        opened.add(1)
        return f"{','.join(ORDER_FIELDS)}\n{key}{',' * 10}\n"

    keys = spark.range(50).select(F.col("id").cast("string").alias("file_key"))
    loaded = RawTable(spark, str(tmp_path / "raw")).load(keys.withColumn("body", body.asNondeterministic()("file_key")), keys=keys)
    assert loaded == {"files": 50, "rows": 50, "rejected": 0}
    assert opened.value == 50
    assert RawTable(spark, str(tmp_path / "raw")).loaded_keys().count() == 50


def test_a_flush_may_take_long(spark, monkeypatch):
    hours = iter(range(0, 10**7, 3600))
    monkeypatch.setattr(landing.time, "monotonic", lambda: next(hours))

    class Slow:
        isActive, polls = True, 0

        @property
        def recentProgress(self):
            self.polls += 1
            return [SimpleNamespace()] if self.polls > 3 else []

        def exception(self):
            return None

    landing.LandingRun(spark, "", "", [Slow()]).await_flush()


def test_files_of_one_task_are_parsed_by_several(spark, tmp_path):
    header = ",".join(ORDER_FIELDS)
    bodies = spark.range(0, 4000, 1, 1).select(
        F.col("id").cast("string").alias("file_key"), F.concat(F.lit(f"{header}\n"), F.substring(F.md5(F.col("id").cast("string")), 1, 12), F.lit("," * 10 + "\n")).alias("body")
    )
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        assert RawTable(spark, str(tmp_path / "raw")).load(bodies)["rows"] == 4000
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert len(glob.glob(f"{tmp_path}/raw/rows/load_id=*/*.parquet")) > 1
