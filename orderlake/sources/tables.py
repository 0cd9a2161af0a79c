"""Table access and publication: views, full rebuilds with a swap, the raw table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import RAW_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a named view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path as a Hadoop ``Path``, and the JVM view."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath, _ = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _numbered(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The numbered files of a small text value, oldest first."""
    fs, jpath, jvm = hadoop_fs(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.[0-9]*")) or []
    return sorted((int(s.getPath().getName().rpartition(".")[2]), s.getPath().toString()) for s in found)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text value; readers see the old or the new one, also after a stop at any point.

    Every value is a file ``<path>.<number>`` of its own, written under a hidden
    name and then renamed; the greatest number counts.  Nothing is deleted.
    """
    fs, jpath, jvm = hadoop_fs(spark, path)
    number = max((n for n, _ in _numbered(spark, path)), default=0) + 1
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_{jpath.getName()}-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{path}.{number:08d}")):
        raise OSError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The latest value written by :func:`write_text_file`, or None."""
    numbered = _numbered(spark, path)
    if not numbered:
        return None
    fs, jpath, jvm = hadoop_fs(spark, numbered[-1][1])
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class VersionedTable:
    """A Parquet table kept as numbered versions below one folder.

    A build writes a new version folder; only after the write succeeds does the
    ``_CURRENT`` pointer move to it.  Readers follow the pointer, so they never
    see a half-written table and a failed build leaves the previous version in
    place.  Writing the same version twice (a retried micro-batch) overwrites
    that version, which keeps retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer(self) -> str:
        return f"{self.root}/_CURRENT"

    def current_version(self) -> str | None:
        text = read_text_file(self.spark, self.pointer)
        return text.strip() if text else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{version}")

    def publish(self, df: DataFrame, version: str) -> DataFrame:
        """Write ``df`` as ``version`` and make it current; return the new table."""
        path = f"{self.root}/{version}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        write_text_file(self.spark, self.pointer, version)
        return self.spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, *, bucket_by: tuple[int, str] | None = None,
                  sort_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Rebuild catalog table ``name`` from ``df``, replacing it only on success.

    The rows are written as a new table under a temporary name first.  With
    ``path`` (an external table on shared storage) the existing table is then
    pointed at the new files in one catalog update, so readers see either the
    old or the new rows; the temporary entry is dropped, its files kept.
    Without ``path`` the old managed table is dropped and the new one renamed
    into place.  Parquet tables cannot overwrite a table that the query itself
    reads, which the temporary name also avoids.
    """
    spark = df.sparkSession
    tmp = f"{name}__build_{uuid.uuid4().hex[:8]}"
    location = None if path is None else f"{path.rstrip('/')}/{tmp}"
    writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
    if location is not None:
        writer = writer.option("path", location)
    if bucket_by is not None:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1])
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(tmp)
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {tmp} RENAME TO {name}")
    elif location is not None:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"DROP TABLE {tmp}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {tmp} RENAME TO {name}")
    return spark.table(name)


def ensure_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """Create the typed raw order table if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], RAW_SCHEMA).write.format("parquet").saveAsTable(name)
    return spark.table(name)
