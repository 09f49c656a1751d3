"""Large CSV files whose values hold line breaks, read by many tasks.

A task that starts in the middle of a file cannot tell whether it starts
inside a quoted value.  So the file is read twice.  The first time each part
counts its lines and quotes; from these counts follow, for every part, the line
number at its start and whether a value is open there.  The second time each
part joins its lines into records.  Only records that cross from one part into
the next are put together by a shuffle.  Spark's CSV parser then splits
the records into values.

The counts also give each record's place among the lines of all files, so that
reading in the files' order needs no sampling of the records.
"""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from tessera.session import stored
from tessera.shipping import ship_by_value
from tessera.sources.csv import READ_OPTIONS

ship_by_value(__name__)

_PART = ["file", "part"]
_COUNTS = "file string, part bigint, lines bigint, quotes bigint, start_0 bigint, start_1 bigint, size bigint"
_PIECES = "file string, part bigint, line bigint, whole boolean, record string, place bigint"
_MIN_PARTS = "spark.sql.files.minPartitionNum"

# Bytes of text that one task sorts when records are read in order: up to the
# most, and less to keep all cores busy, but at least the least.
_MOST_SORTED, _LEAST_SORTED = 32 << 20, 1 << 20


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Slices of rows of one file part each, and whether a part begins there."""
    last = None
    for batch in batches:
        at = 0
        while at < len(batch):
            key = batch["file"][at].as_py(), batch["part"][at].as_py()
            same = pc.and_(pc.equal(batch["file"], key[0]), pc.equal(batch["part"], key[1])).to_numpy(zero_copy_only=False)[at:]
            size = len(same) if same.all() else int(same.argmin())
            yield key != last, batch.slice(at, size)
            last, at = key, at + size


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, quotes and bytes per part, and where its last record starts if no
    value (0) or one (1) is open at its start."""
    found: dict[tuple, list] = {}
    for _, rows in _parts(batches):
        key = rows["file"][0].as_py(), rows["part"][0].as_py()
        lines, quotes, *starts, size = found.get(key, [0, 0, None, None, 0])
        before = np.cumsum([quotes, *pc.count_substring(rows["value"], '"').to_numpy()])
        for is_open in (0, 1):
            at = np.flatnonzero((before[:-1] + is_open) % 2 == 0)
            starts[is_open] = lines + int(at[-1]) if len(at) else starts[is_open]
        found[key] = [lines + len(rows), int(before[-1]), *starts, size + rows["value"].nbytes]
    columns = list(zip(*((*key, *counts) for key, counts in found.items()), strict=True)) or [[]] * 7
    kinds = [pa.string()] + [pa.int64()] * 6
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["file", "part", "lines", "quotes", "start_0", "start_1", "size"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records and pieces of records of each part, with their first line."""
    held: list[str] = []
    place, line, number, is_open, earlier = ("", 0), 0, 0, 0, 0

    def piece(whole: bool) -> pa.RecordBatch:
        columns = [place[0]], [place[1]], [line], [whole], ["\n".join(held)], [earlier + line]
        return pa.RecordBatch.from_pydict(dict(zip(("file", "part", "line", "whole", "record", "place"), columns, strict=True)))

    for begins, rows in _parts(batches):
        if begins:
            if held:
                yield piece(whole and not is_open)
            held, place = [], (rows["file"][0].as_py(), rows["part"][0].as_py())
            number, is_open, line, earlier = (rows[name][0].as_py() for name in ("lines_before", "open_before", "open_line", "earlier"))
            whole = not is_open
        values = rows["value"]
        before = (is_open + np.cumsum([0, *pc.count_substring(values, '"').to_numpy()])) % 2
        starts, is_open = np.flatnonzero(before[:-1] == 0), int(before[-1])
        if not len(starts):
            held += values.to_pylist()
        else:
            held += values.slice(0, int(starts[0])).to_pylist()
            if held:
                yield piece(whole)
            full = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)
            n = len(full)
            lines = pa.array(number + starts[:-1] + 1, pa.int64())
            constants = pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64())
            columns = [*constants, lines, pa.array([True] * n, pa.bool_()), pc.binary_join(full, "\n"), pc.add(lines, earlier)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "part", "line", "whole", "record", "place"])
            # The last record may go on in the next rows.
            held, line, whole = values.slice(int(starts[-1])).to_pylist(), number + int(starts[-1]) + 1, True
        number += len(rows)
    if held:
        yield piece(whole and not is_open)


class Records(NamedTuple):
    """``rows``: file, line (from 1), record and ``place``, the line counted over
    all files in path order.  ``first``: the text of the first record.  ``lines``
    and ``size`` (bytes) are those of all files."""

    rows: DataFrame
    first: str
    lines: int
    size: int


def read_records(spark: SparkSession, path: str) -> Records:
    """Every record of the CSV files at ``path``.

    A record is the exact text between two line feeds outside of quotes; lines
    are counted at every line feed.  The records are stored in the shared
    folder on the way.
    """
    text = spark.read.text(path, lineSep="\n")
    text = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")
    # Both passes have to cut the files alike, whatever executors come and go.
    previous = spark.conf.get(_MIN_PARTS, None)
    spark.conf.set(_MIN_PARTS, previous or str(spark.sparkContext.defaultParallelism))
    try:
        counts = text.mapInArrow(_count, _COUNTS)
        # One row per part of a file: small next to the files.
        all_before = Window.orderBy(*_PART).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("all_lines_before", F.coalesce(F.sum("lines").over(all_before), F.lit(0)))
        before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("lines_before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
        counts = counts.withColumn("open_before", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
        start = F.when(F.col("open_before") == 0, F.col("start_0")).otherwise(F.col("start_1")) + F.col("lines_before") + 1
        counts = counts.withColumn("start", start).withColumn("open_line", F.coalesce(F.last("start", ignorenulls=True).over(before), F.lit(1)))
        earlier = (F.col("all_lines_before") - F.col("lines_before")).alias("earlier")
        parts = stored(counts.select(*_PART, "lines", "size", "lines_before", "open_before", "open_line", earlier), "csv_parts")
        total = parts.agg(F.sum("lines").alias("lines"), F.sum("size").alias("size")).first()
        placed = text.join(F.broadcast(parts.drop("lines", "size")), _PART, "left")
        known = F.when(F.col("lines_before").isNull(), F.raise_error(F.lit("the files were cut differently"))).otherwise(F.col("lines_before"))
        pieces = stored(placed.withColumn("lines_before", known).mapInArrow(_join, _PIECES), "csv_records")
    finally:
        spark.conf.unset(_MIN_PARTS) if previous is None else spark.conf.set(_MIN_PARTS, previous)
    parted = pieces.where("not whole").groupBy("file", "line", "place").agg(F.array_sort(F.collect_list(F.struct("part", "record"))).alias("pieces"))
    parted = parted.select("file", "line", F.array_join(F.col("pieces.record"), "\n").alias("record"), "place")
    first = pieces.where("place = 1").select("part", "record").collect()
    rows = pieces.where("whole").select("file", "line", "record", "place").unionByName(parted)
    return Records(rows, "\n".join(piece["record"] for piece in sorted(first)), total["lines"] or 0, total["size"] or 0)


def _in_order(records: Records) -> Records:
    """The records sorted by place, in partitions of as many lines each."""
    cores = records.rows.sparkSession.sparkContext.defaultParallelism
    n = max(1, math.ceil(records.size / max(_LEAST_SORTED, min(_MOST_SORTED, records.size / cores))))
    number = F.floor((F.col("place") - 1) * n / max(records.lines, 1)).cast("int")
    return records._replace(rows=records.rows.repartitionById(n, number).sortWithinPartitions("place"))


def read_large_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, in_order: bool = False) -> DataFrame:
    """CSV files with a header whose values may hold line breaks, read in parts.

    Returns ``_file`` and ``_line``, where each record starts, and the columns;
    without a schema these are text, named by the header.  Values are exact,
    and NULL (nothing between commas) and empty text (``""``) differ.  Blank
    lines are left out.  ``in_order`` sorts the rows by file and line.
    """
    # Sorted as text, before the parser makes them wide.
    records = _in_order(read_records(spark, path)) if in_order else read_records(spark, path)
    text = records.first
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in next(csv.reader(io.StringIO(text.rstrip("\r"), newline="")), [])])
    fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    record = F.regexp_replace("record", "\r\\z", "") if text.endswith("\r") else F.col("record")
    rows = records.rows.where((F.col("line") > 1) & ~F.col("record").isin("", "\r"))
    options = {**READ_OPTIONS, "header": "false", "multiLine": "true", "lineSep": "\n"}
    return rows.select(F.col("file").alias("_file"), F.col("line").alias("_line"), F.from_csv(record, fields, options).alias("_row")).select("_file", "_line", "_row.*")
