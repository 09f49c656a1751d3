"""Fixity audit of WARC archives with Merkle trees.

Each record of an archive is hashed at its byte offset.  The records of an
offset range are hashed together, ranges are joined sixteen at a time, and so
on up to one root per archive.  Replicas with equal roots are equal.  For the
others only the ranges whose hashes differ are followed down, so the records
compared in the end are those of the damaged ranges.  There records are matched
by content, since one that was cut or lost moves all later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

RANGE_BYTES = 1 << 18
FANOUT = 16
_KEYS = ["archive", "part"]
_URI = r"(?imd)^WARC-Target-URI:[\x20\t]*([^\r\n]*)"


def warc_record(uri: Column, payload: Column) -> Column:
    """A WARC 1.0 resource record as text."""
    payload = F.coalesce(payload, F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")))
    return F.concat(head, F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"), payload, F.lit("\r\n\r\n"))


def with_offsets(records: DataFrame, order: str) -> DataFrame:
    """Append each record's byte offset in its archive, records in ``order``.

    Archives are files of limited size, as crawlers write them; one archive's
    record lengths are summed in one task.
    """
    before = Window.partitionBy("archive").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(parts), "\n").cast("binary"), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset, size, digest and target URI of each record (archive, offset, record).

    The URI is looked for up to the first blank line.
    """
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    head = F.substring_index(F.substring_index(content.cast("string"), "\r\n\r\n", 1), "\n\n", 1)
    # As a struct, an archive without a name equals itself in every join.
    return stored(records.select(F.struct("archive").alias("archive"), F.col("offset").cast("bigint").alias("offset"), F.octet_length(content).alias("size"), F.sha2(content, 256).alias("digest"), F.regexp_extract(head, _URI, 1).alias("uri")), "records")


def tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The trees over offset ranges, from the smallest ranges to the roots."""
    leaf = F.concat_ws(":", F.lpad(F.col("offset").cast("string"), 20, "0"), "size", "digest")
    level = hashes.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("part")).agg(_digest(F.collect_list(leaf)).alias("digest"))
    out = [stored(level, "ranges")]
    for _ in range(levels):
        child = F.concat_ws(":", F.lpad(F.col("part").cast("string"), 20, "0"), "digest")
        level = out[-1].groupBy("archive", F.floor(F.col("part") / FANOUT).alias("part")).agg(_digest(F.collect_list(child)).alias("digest"))
        out.append(stored(level, "ranges"))
    return out


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ranges that differ or that one side lacks."""
    both = left.withColumnRenamed("digest", "_left").join(right.withColumnRenamed("digest", "_right"), _KEYS, "full")
    return both.where(~F.col("_left").eqNullSafe(F.col("_right"))).select(*_KEYS)


def damaged(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original.

    Both have archive, offset and record (text or bytes; null counts as
    empty); other columns are left aside.  Returns archive, offset, both
    digests and ``status``: altered, missing or added.  Records that only moved
    are sound.  What is left on both sides is paired by target URI, or by
    offset where a record names none; ``offset`` is that in the original, for
    added records that in the replica.  Records whose archive is null form an
    archive of their own, and repeated rows count each time.  Equal replicas
    give no rows.
    """
    left, right = record_hashes(original), record_hashes(replica)
    end = max(side.agg(F.max("offset")).first()[0] or 0 for side in (left, right))
    levels = 0
    while end // RANGE_BYTES // FANOUT**levels:
        levels += 1
    trees = list(zip(tree(left, levels), tree(right, levels), strict=True))
    suspects = _differing(*trees[-1])
    for near, far in reversed(trees[:-1]):
        parent = [F.col("archive"), F.floor(F.col("part") / FANOUT).alias("part")]
        below = lambda side: side.withColumn("up", parent[1]).join(suspects.withColumnRenamed("part", "up"), ["archive", "up"], "left_semi").drop("up")
        suspects = _differing(below(near), below(far))
    suspects = stored(suspects, "suspects")

    def numbered(side: DataFrame, key: str) -> DataFrame:
        """Number the records of an archive that have the same ``key``."""
        return side.withColumn("copy", F.row_number().over(Window.partitionBy("archive", key).orderBy("offset", "digest")))

    def records(side: DataFrame) -> DataFrame:
        inside = side.withColumn("part", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, _KEYS, "left_semi")
        return numbered(inside.select("archive", "offset", "digest", "uri"), "digest")

    def unmatched(side: DataFrame, other: DataFrame, name: str) -> DataFrame:
        rest = side.join(other.select("archive", "digest", "copy"), ["archive", "digest", "copy"], "left_anti")
        named = rest.withColumn("name", F.when(F.col("uri") == "", F.col("offset").cast("string")).otherwise(F.col("uri")))
        return numbered(named, "name").select("archive", "name", "copy", F.col("digest").alias(name), F.col("offset").alias(f"{name}_at"))

    near, far = records(left), records(right)
    both = unmatched(near, far, "expected").join(unmatched(far, near, "found"), ["archive", "name", "copy"], "full")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("altered")
    return both.select("archive.archive", F.coalesce("expected_at", "found_at").alias("offset"), "expected", "found", status.alias("status"))
