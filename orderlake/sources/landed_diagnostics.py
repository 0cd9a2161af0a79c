"""Diagnostics over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replayed_files(files: DataFrame) -> DataFrame:
    """Files whose body repeats an earlier file's body, with the first such file.

    The first file of each body is found with a partially aggregated minimum
    over (written_at, file_key), then joined back on a hash of the body; a body repeated
    very often is split by adaptive skew handling rather than sent to one task.
    """
    bodies = files.select("file_key", "written_at", F.sha2("body", 256).alias("hash"))
    firsts = bodies.groupBy("hash").agg(F.min(F.struct("written_at", "file_key")).alias("_first"))
    joined = bodies.join(firsts, "hash")
    return joined.where(F.col("file_key") != F.col("_first.file_key")).select(
        "file_key", F.col("_first.file_key").alias("original_key")
    )
