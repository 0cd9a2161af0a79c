"""Landed CSV batch files: layout labels, metrics, parsing, validation and loading.

A landed file is handled as a row ``(file_key, body)``.  In production the
rows come from :func:`read_landed_dir`, which reads every file of a landing
folder whole (the files are small batches), so the same parsing serves files
on any Hadoop-compatible store and bodies already held in a table.

Validation follows the typed raw table: a record must have exactly 11
fields, and each non-empty field must fit its column (a real calendar date,
a 32-bit integer, a price of up to 8+2 digits, text within its byte limit).
Empty fields load as NULL; text is kept verbatim.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import csvtext
from orderlake.functions.rules import rule_for, typed_value
from orderlake.schemas import ORDER_FIELDS, RAW_SCHEMA
from orderlake.sources.batch_files import BatchFiles
from orderlake.sources.tables import hadoop_fs, path_exists, read_text_file, write_text_file

FIELD_COUNT = "field_count"


def canonical_key(path: Column) -> Column:
    """One spelling per file: local paths come as ``file:///x`` or ``file:/x``."""
    return F.regexp_replace(path, "^file:///", "file:/")


def read_landed_dir(spark: SparkSession, path: str | list[str], names: str = "*") -> DataFrame:
    """Every file below ``path`` (or every file of a list) whose name fits ``names``, as ``(file_key, written_at, body)``."""
    paths = [path] if isinstance(path, str) else path
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", names).text(paths, wholetext=True)
    return files.select(
        canonical_key(F.col("_metadata.file_path")).alias("file_key"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def landing_layout(files: DataFrame) -> DataFrame:
    """UTC write-date folder and batch label of each landed file.

    ``batch_no`` is a file's 0-based rank by (written_at, file_key) among the
    files of its UTC day.  A busy day is not ranked in one task: files are
    first counted per second of the day, each second's offset within its day
    comes from a running sum over those counts (at most 86,400 rows per day),
    and the files are then numbered within their second.
    """
    ts = F.col("written_at")
    keyed = files.select(
        "file_key",
        "written_at",
        F.to_date(ts).alias("_day"),
        F.floor(F.unix_micros(ts) / 1_000_000).alias("_second"),
    )
    per_second = keyed.groupBy("_day", "_second").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_day").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_second.select("_day", "_second", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_day", "_second").orderBy("written_at", "file_key")
    ranked = keyed.join(offsets, ["_day", "_second"]).withColumn(
        "batch_no", (F.col("_offset") + F.row_number().over(within) - 1).cast("int")
    )
    return ranked.select(
        "file_key",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        "batch_no",
        batch_label(ts, F.col("batch_no")).alias("label"),
    )


def batch_label(ts: Column, batch_no: Column) -> Column:
    """``year_YYYY_month_MM_day_DD_batch_YYYYMMDD_HHMMSS_NNNN`` from a UTC time and batch number."""
    return F.concat(
        F.date_format(ts, "'year_'yyyy'_month_'MM'_day_'dd'_batch_'yyyyMMdd'_'HHmmss'_'"),
        F.format_string("%04d", batch_no),
    )


def records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data record: ``file_key``, 1-based ``record_no`` and its field texts.

    The header line is skipped; a quoted line break does not start a record.
    ``keep`` names columns of ``files`` to carry along, with the record's text in ``_record``.
    """
    keep = keep or []
    exploded = files.select("file_key", *keep, F.posexplode(csvtext.split_records(F.col("body"))).alias("_pos", "_record"))
    data = exploded.where(F.col("_pos") > 0)
    return data.select(
        "file_key",
        F.col("_pos").cast("int").alias("record_no"),
        csvtext.fields_of(F.col("_record")).alias("fields"),
        *([*keep, "_record"] if keep else []),
    )


def ingest_metrics(files: DataFrame) -> DataFrame:
    """Files and data records landed per UTC write day (replayed files count again)."""
    n_records = F.size(csvtext.split_records(F.col("body"))) - 1
    return files.groupBy(F.to_date("written_at").alias("write_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(n_records).cast("bigint").alias("records")
    )


def _field_text(i: int) -> Column:
    value = F.get(F.col("fields"), i)
    return F.when(value != "", value)


def validated(recs: DataFrame, text_of=_field_text, field_count: Column | None = None) -> DataFrame:
    """Add ``reason`` (NULL when the record is valid) and the 11 typed raw columns.

    ``reason`` is ``field_count`` when the record does not have exactly 11
    fields, else the first field in schema order that breaks its rule.
    """
    count_ok = F.size("fields") == len(ORDER_FIELDS) if field_count is None else field_count
    reason = F.when(~F.coalesce(count_ok, F.lit(False)), F.lit(FIELD_COUNT))
    for i, name in enumerate(ORDER_FIELDS):
        text = text_of(i)
        reason = reason.when(text.isNotNull() & ~rule_for(name)(text), F.lit(name))
    typed = [typed_value(name, text_of(i)).cast(RAW_SCHEMA[name].dataType).alias(name) for i, name in enumerate(ORDER_FIELDS)]
    return recs.select("*", reason.alias("reason"), *typed)


def load_rejects(files: DataFrame) -> DataFrame:
    """Every record the loader rejects, with the reason."""
    return validated(records(files)).where(F.col("reason").isNotNull()).select("file_key", "record_no", "reason")


def accepted_rows(files: DataFrame) -> DataFrame:
    """The typed raw rows of every valid record."""
    return validated(records(files)).where(F.col("reason").isNull()).select(*ORDER_FIELDS)


def compact(files: DataFrame, path: str) -> DataFrame:
    """Copy every record of ``files`` to columnar files partitioned by UTC write date; return the whole copy.

    Files whose key the copy already holds add nothing.  The number of files
    written follows the volume of a day, as Spark sizes their partitions.  A
    record with misplaced quotes is kept whole as its only field.
    """
    spark = files.sparkSession
    copy = spark.read.schema("file_key string, record_no int, year int, month int, day int, fields array<string>")
    todo = files
    if path_exists(spark, path):
        todo = files.join(copy.parquet(path).select("file_key"), "file_key", "left_anti")
    ts = F.col("written_at")
    dated = todo.select("file_key", "body", F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))
    whole = F.when(F.col("fields").isNull(), F.array("_record")).otherwise(F.col("fields"))
    rows = records(dated, keep=["year", "month", "day"]).select("file_key", "record_no", "year", "month", "day", whole.alias("fields"))
    rows.hint("rebalance", "year", "month", "day").write.mode("append").partitionBy("year", "month", "day").parquet(path)
    return copy.parquet(path).select("file_key", "record_no", "year", "month", "day", "fields")


class RawTable:
    """The typed raw order table at a path, with a manifest of loaded files.

    Loads append; nothing is ever replaced.  Each load writes its rows under
    its own ``load_id`` folder, then its rejects, and last its entries in the
    manifest of loaded files.  The manifest entry is the commit: readers see
    only rows of loads that reached the manifest, so a load that fails at any
    point leaves the table as it was, and a retried load cannot double rows.
    The manifest also lets a load pick only files not loaded before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/rows"
        self.manifest_path = f"{self.root}/_loaded_files"
        self.quarantine_path = f"{self.root}/_rejects"

    def ensure(self) -> "RawTable":
        """Create the table if it does not exist yet."""
        for path in (self.rows_path, self.manifest_path):
            if not path_exists(self.spark, path):
                fs, jpath, _ = hadoop_fs(self.spark, path)
                fs.mkdirs(jpath)
        return self

    def _committed(self) -> DataFrame:
        return self.spark.read.schema("file_key string, load_id string").parquet(self.manifest_path)

    def read(self) -> DataFrame:
        """Rows of committed loads only."""
        stored = T.StructType(RAW_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(self.rows_path)
        loads = self._committed().select("load_id").distinct()
        return rows.join(loads, "load_id", "left_semi").select(*ORDER_FIELDS)

    def loaded_keys(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self._committed().select("file_key")

    def load_new(self, landing_path: str, checkpoint: str) -> dict[str, int]:
        """Load the batches that were completed in a landing folder since the last call with this checkpoint.

        Only their files are opened, chosen by name.  A load repeated after a stop
        skips the files that the manifest already holds.
        """
        self.ensure()
        position = f"{checkpoint.rstrip('/')}/last_batch"
        last = int(read_text_file(self.spark, position) or -1)
        landed = BatchFiles(self.spark, landing_path)
        newest = landed.committed().agg(F.max("batch_id")).first()[0]
        if newest is None or newest <= last:
            return {"files": 0, "rows": 0, "rejected": 0}
        fs, jpath, _ = hadoop_fs(self.spark, landing_path)
        key = canonical_key(F.concat(F.lit(f"{fs.makeQualified(jpath).toUri()}/"), "file")).alias("file_key")
        total = self.load(landed.bodies(last).select(key, "body"), keys=landed.names(last).select(key))
        write_text_file(self.spark, position, str(newest))
        return total

    def load(self, files: DataFrame, only_new: bool = True, keys: DataFrame | None = None) -> dict[str, int]:
        """Append the valid records of ``files``; quarantine the rest with their file key.

        With ``only_new`` (the default) files whose key is in the manifest are
        skipped; otherwise every file is loaded again, as the original loader did.
        ``keys`` may give the keys of ``files`` where that saves reading the files a second time.
        Returns the numbers of files, rows appended and records rejected.
        """
        self.ensure()
        todo, keys = files, files.select("file_key") if keys is None else keys
        known = self.loaded_keys()
        if only_new and known is not None:
            todo, keys = (df.join(known, "file_key", "left_anti") for df in (todo, keys))
        load_id = uuid.uuid4().hex
        # Dealt out evenly by size first: however many files one task reads, none parses and holds them all.
        checked = validated(records(todo.select("file_key", "body").hint("rebalance"))).persist()
        try:
            stats = checked.agg(
                F.count_distinct("file_key").alias("files"),
                F.count_if(F.col("reason").isNull()).alias("rows"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            ).first()
            good = checked.where(F.col("reason").isNull()).select(*ORDER_FIELDS)
            bad = checked.where(F.col("reason").isNotNull()).select("file_key", "record_no", "reason", "fields")
            good.write.parquet(f"{self.rows_path}/load_id={load_id}")
            bad.write.parquet(f"{self.quarantine_path}/load_id={load_id}")
            # The manifest entry commits the load; files without records are recorded too.
            keys.distinct().write.parquet(f"{self.manifest_path}/load_id={load_id}")
        finally:
            checked.unpersist()
        return {"files": int(stats["files"]), "rows": int(stats["rows"]), "rejected": int(stats["rejected"])}
