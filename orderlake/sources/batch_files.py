"""Many small headed CSV files per batch, visible to readers once their batch is complete.

Each task writes its files straight to storage, as a file costs far less there than
through a Spark writer that is opened anew every few records.  File names begin with the id
of the attempt that wrote them.  When all tasks are done, one entry below
``<root>/_committed`` names the attempts that count: readers skip every other file,
so a batch that stopped half-way or a repeated task neither shows nor doubles records.
The entry also tells where the files are and how many there are, so that reading them needs no
listing of folders, and a few tasks can open very many files.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_FIELDS, WIRE_SCHEMA
from orderlake.sources.tables import path_exists

# CSV in Python's dialect: doubled quotes, spaces kept, header line first.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n"}
_WRITTEN = "writer string, folder string, files long, records long"
# Files that one task reads, and those that are dealt out together.
FILES_PER_TASK, FILES_TOGETHER = 2_500, 250


def _file_name(folder: str, writer: str, number: int) -> str:
    return f"{folder}/{writer}-{number:08d}.csv"


def _whole(file: pa.NativeFile) -> Iterator[str]:
    yield file.read().decode()


def _records(file: pa.NativeFile) -> Iterator[str]:
    """The records after the header, one at a time; a quoted line break does not end a record."""
    lines = io.TextIOWrapper(file, encoding="utf-8", newline="\n")
    next(lines, None)
    record = ""
    for line in lines:
        record += line
        if record.count('"') % 2 == 0:
            yield record.removesuffix("\n")
            record = ""


class BatchFiles:
    """The order records of numbered batches as CSV files below ``root``, a storage address that every executor can write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def has(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/_committed/batch_id={batch_id}/_SUCCESS")

    def write(self, records: DataFrame, batch_id: int, folder: str, max_rows: int | None = None, folder_per_task: bool = False) -> dict[str, int]:
        """Write ``records`` to ``<root>/<folder>``, at most ``max_rows`` per file, in place of what the batch had before.

        With ``folder_per_task`` each task writes to a folder of its own below that: tasks that add
        very many files to the same folder wait for each other.
        Returns the numbers of files and records.
        """
        root, header = self.root, ",".join(ORDER_FIELDS)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = fs.FileSystem.from_uri(root)
            writer, files, written, out = uuid.uuid4().hex, 0, 0, None
            target = f"{folder}/{writer}" if folder_per_task else folder
            store.create_dir(f"{base}/{target}", recursive=True)
            try:
                for batch in batches:
                    lines = batch["line"].to_pylist()
                    at = 0
                    while at < len(lines):
                        if out is None:
                            out = store.open_output_stream(f"{base}/{_file_name(target, writer, files)}")
                            out.write(f"{header}\n".encode())
                            files, room = files + 1, max_rows
                        part = lines[at:] if room is None else lines[at:at + room]
                        out.write(("\n".join(part) + "\n").encode())
                        at, written = at + len(part), written + len(part)
                        if room is not None:
                            room -= len(part)
                            if not room:
                                out.close()
                                out = None
            finally:
                if out is not None:
                    out.close()
            if files:
                yield pa.RecordBatch.from_pylist([{"writer": writer, "folder": target, "files": files, "records": written}])

        lines = records.select(F.to_csv(F.struct(*ORDER_FIELDS), CSV_WRITE_OPTIONS).alias("line"))
        done = [tuple(r) for r in lines.mapInArrow(write_files, _WRITTEN).collect()]
        entry = self.spark.createDataFrame(done, _WRITTEN).coalesce(1)
        entry.write.mode("overwrite").parquet(f"{self.root}/_committed/batch_id={batch_id}")
        return {"files": sum(d[2] for d in done), "records": sum(d[3] for d in done)}

    def committed(self) -> DataFrame:
        """``writer, folder, files, records, batch_id`` of every complete batch: a row per task that wrote files."""
        schema = f"{_WRITTEN}, batch_id long"
        if not path_exists(self.spark, f"{self.root}/_committed"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/_committed")

    def _texts(self, split: Callable[[pa.NativeFile], Iterator[str]], after: int = -1) -> DataFrame:
        """``batch_id, file, text`` for all that ``split`` finds in the files of complete batches later than ``after``."""
        root, done = self.root, self.committed().where(F.col("batch_id") > after)
        files = done.agg(F.sum("files")).first()[0] or 0
        first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("files") - 1, F.lit(FILES_TOGETHER).cast("long")))
        parts = done.select("*", first.alias("first")).repartition(max(1, math.ceil(files / FILES_PER_TASK)))

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = fs.FileSystem.from_uri(root)

            def texts() -> Iterator[tuple[int, str, str]]:
                for part in (p for batch in batches for p in batch.to_pylist()):
                    for number in range(part["first"], min(part["first"] + FILES_TOGETHER, part["files"])):
                        name = _file_name(part["folder"], part["writer"], number)
                        with store.open_input_stream(f"{base}/{name}") as file:
                            for text in split(file):
                                yield part["batch_id"], name, text

            found = texts()
            while some := list(islice(found, 5_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=["batch_id", "file", "text"])

        return parts.mapInArrow(read_files, "batch_id long, file string, text string")

    def names(self, after: int = -1) -> DataFrame:
        """``file``, the path below the root, of every file of the complete batches later than ``after``."""
        number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("files") - 1))
        numbered = self.committed().where(F.col("batch_id") > after).select("folder", "writer", number.alias("number"))
        return numbered.select(F.format_string("%s/%s-%08d.csv", "folder", "writer", "number").alias("file"))

    def bodies(self, after: int = -1) -> DataFrame:
        """``file, body``: the files that :meth:`names` names, each read whole."""
        return self._texts(_whole, after).select("file", F.col("text").alias("body"))

    def read(self) -> DataFrame:
        """The records of all complete batches as text fields, with ``batch_id`` and ``file_name``."""
        record = F.from_csv("text", WIRE_SCHEMA.simpleString(), CSV_READ_OPTIONS)
        return self._texts(_records).select(F.inline(F.array(record)), F.substring_index("file", "/", -1).alias("file_name"), "batch_id")
