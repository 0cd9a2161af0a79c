"""Token ids as length-delimited binary records, with a separate offset index.

A record file holds, for each document and in ascending key order::

    length of the payload        8 bytes, little-endian
    masked checksum of length    4 bytes
    payload                      the token ids, ``width`` bytes each, little-endian
    masked checksum of payload   4 bytes

A checksum is the CRC-32 of the bytes, masked (rotated right by 15 bits, plus
0xA282EAD8) so that data holding such checksums can itself be summed safely.

Each task writes its range of the key order to a file of its own and returns
that file's index rows.  The index is a Parquet table committed by Spark, so
files of lost or repeated attempts are named nowhere and are never read.
Readers may take index rows in any order, such as shuffled.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from orderlake.llm.chunks import id_lists, library_encoder

INDEX_SCHEMA = "key long, file string, offset long, width int, n_tokens long, start_in_file long"


class CorruptRecord(ValueError):
    """A record whose checksum or length does not match its bytes."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(stream) -> bytes:
    """The payload of the record at the stream's position."""
    head = stream.read(12)
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise CorruptRecord("the length of a record fails its checksum")
    payload = stream.read(struct.unpack("<Q", head[:8])[0])
    if masked_crc(payload) != int.from_bytes(stream.read(4), "little"):
        raise CorruptRecord("a record fails its checksum")
    return payload


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                        end_id: int | None = None, width: int = 4) -> DataFrame:
    """Encode ``text`` and write one record per row below ``folder``; return the offset index.

    ``folder`` is a storage address that every executor can write.  ``end_id``
    is appended to each document.  ``width`` is 2 for vocabularies of up to
    65,536 ids, else 4.  Rows with a null or repeated key are all written:
    null keys first, repeats by a hash of their text.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = [F.col("key"), F.xxhash64("text"), F.col("text")]
    ranged = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/records", recursive=True)
        name, offset, start = f"records/{uuid.uuid4().hex}.bin", 0, 0
        encoder = library_encoder(tokenizer)
        out = None
        try:
            for batch in batches:
                out = out or store.open_output_stream(f"{root}/{name}")
                offsets, counts = [], []
                for ids in encoder.encode(t.as_py() for t in batch["text"]):
                    ids = np.frombuffer(ids + end, dtype="<u4")
                    if width == 2 and len(ids) and ids.max() > 0xFFFF:
                        raise ValueError("an id does not fit two bytes")
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    offsets.append(offset)
                    counts.append(len(ids))
                    offset += len(record)
                n = len(counts)
                starts = start + np.cumsum([0, *counts], dtype=np.int64)
                start = int(starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], pa.array([name] * n, pa.string()), pa.array(offsets, pa.int64()), pa.array([width] * n, pa.int32()),
                     pa.array(counts, pa.int64()), pa.array(starts[:-1])],
                    names=["key", "file", "offset", "width", "n_tokens", "start_in_file"],
                )
        finally:
            encoder.forget()
            if out:
                out.close()

    index = f"{folder}/index"
    # The task number orders the files: ranges of the key order ascend with it.
    ranged.mapInArrow(write, INDEX_SCHEMA).withColumn("part", F.spark_partition_id()).write.parquet(index)
    return documents.sparkSession.read.parquet(index)


def with_global_start(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of ids in all records before this one.

    Only one total per file meets in the running sum.
    """
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start")


def read_token_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """``index`` with ``token_ids``, the checked payload of each row's record.

    Consecutive rows of one file are read through one open stream.  Raises
    ``CorruptRecord`` where bytes do not match their checksum.
    """
    schema = StructType([*index.drop("token_ids").schema, StructField("token_ids", ArrayType(IntegerType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, stream = None, None
        for batch in batches:
            # A slice of rows at a time bounds the ids held at once.
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                payloads = []
                for file, offset, width in zip(rows["file"].to_pylist(), rows["offset"].to_pylist(), rows["width"].to_pylist()):
                    if file != name:
                        name, stream = file, store.open_input_file(f"{root}/{file}")
                    stream.seek(offset)
                    payloads.append(np.frombuffer(read_frame(stream), dtype=f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*rows.columns, id_lists(payloads)], names=[*rows.schema.names, "token_ids"])

    return index.drop("token_ids").mapInArrow(read, schema)


def by_file(index: DataFrame, tasks: int) -> DataFrame:
    """The index dealt to ``tasks`` tasks by file, in file order: for a sequential read of everything."""
    return index.repartition(tasks, "file").sortWithinPartitions("file", "offset")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def run(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in lists], pa.int64())

    return run(ids)
