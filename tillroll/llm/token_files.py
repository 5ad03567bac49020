"""Token ids of documents in Parquet files that can be read in part."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tokens

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS_AT_ONCE = 256

#: How the files are laid out. Ids are dictionary-encoded, which packs them into as many
#: bits as a row group needs; the second writer version delta-encodes the other columns.
#: Small pages and the page indexes that Parquet writes by default let a reader that looks
#: for a few documents skip the rest.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
}


def _encoder(vocabulary: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokens.worker_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                ids = [x + end for x in encoder.encode(rows.column(1).to_pylist())]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                columns = [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])
                before += int(ends[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every text and ``end_id`` to ``path``, in ascending ``doc_id`` order over all files.

    A null text has only the end id. Repeated rows are written each, and rows without
    ``doc_id`` come first. Besides ``doc_id`` and the list ``ids`` a row has ``n_tokens``,
    and its place: the ``part`` it was written in and ``part_start``, the ids before it there.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        _encoder(vocabulary, end_id), "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
    ).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Columns that are not used are not read: positions and lengths come without any ids.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # one row of two numbers for each task that wrote: small beside the ids, which need not be shuffled
    return files.join(F.broadcast(firsts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def ids_checksum(ids: Column | str) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)
