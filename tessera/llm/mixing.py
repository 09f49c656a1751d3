"""Mixing sources to target weights.

Every source gets a share of all words by its weight; no source is used more
than ``MAX_EPOCHS`` times over, and what it cannot take goes to the others.
Complete passes over a source come first.  The rest of its target is drawn
by weighted sampling without replacement (Efraimidis and Spirakis, 2006):
each document gets an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until their words fill the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
LOW_QUALITY_WEIGHT = 0.5
_CELLS = 1024
_PARTS = 64


def word_count(text: Column) -> Column:
    """Words (runs without white space) of a text; 0 for null."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size) plus ``target``.

    Sources in code-point order, null last, weigh 5, 2, 1, repeating.  A
    source stops at ``MAX_EPOCHS`` times its size; the sources that stop are
    those with the smallest size per weight, so one ordered pass finds the
    common rate of the others.  This runs on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, SOURCE_WEIGHTS))
    ranked = sizes.withColumn("w", F.element_at(weight, (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS) + 1))
    ranked = ranked.withColumn("cap", MAX_EPOCHS * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    ranked = ranked.withColumn("rate", rate)
    free = F.when(F.col("cap") / F.col("w") >= F.col("rate"), F.col("rate"))
    ranked = ranked.withColumn("common", F.first(free, ignorenulls=True).over(everything))
    return ranked.select("source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("w"), "cap")).alias("target"))


def mix(docs: DataFrame, quality: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, size, source_size, target, ``copies`` (times the document
    is used) and ``taken`` (copies times size).  ``quality`` may give 0 or 1
    per doc_id (the lowest counts); documents marked 0 are half as likely to be
    drawn in the last, partial pass.  Keys depend on the doc_id alone, so
    reruns agree; repeated ids share a key and are ranked in a row.  Documents
    without words are never needed and take 0 copies beyond complete passes.
    The document that crosses the target is taken if that comes nearer to it.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is None:
        weight = F.lit(1.0)
    else:
        marks = quality.groupBy("doc_id").agg(F.min("quality").alias("_quality"))
        rows = rows.join(marks, "doc_id", "left")
        weight = F.when(F.col("_quality") == 0, LOW_QUALITY_WEIGHT).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = stored(rows.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("key")), "mixing")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MAX_EPOCHS))).otherwise(0).cast("bigint")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", epochs.alias("epochs"), (F.col("target") - epochs * F.col("source_size")).alias("rest"))
    # Words per range of keys first, so that only one narrow range of each
    # source has to be put in order however large the source is.
    cell = F.floor(F.col("key") * _CELLS).alias("cell")
    cells = rows.groupBy("source", cell).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    cells = cells.select(F.col("source").alias("_source"), "cell", running.alias("through"), (running - F.col("words")).alias("before"))
    edges = cells.join(targets, cells["_source"].eqNullSafe(targets["_source"])).where("before < rest and rest <= through")
    edges = edges.groupBy(targets["_source"]).agg(F.min("cell").alias("edge"), F.min("before").alias("before"))
    edges = edges.withColumnRenamed("_source", "_edge_source")
    plan = targets.join(edges, targets["_source"].eqNullSafe(edges["_edge_source"]), "left").drop("_edge_source")
    # One source may hold most documents: each meets one of several copies of its plan.
    plan = plan.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(_PARTS)).cast("int"))
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["_source"]) & (rows["part"] == plan["_part"]), "left").withColumn("cell", cell)
    ordered = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_edge = rows.where("cell = edge").withColumn("through", F.col("before") + F.sum("size").over(ordered))
    beyond, short = F.col("through") - F.col("rest"), F.col("rest") - (F.col("through") - F.col("size"))
    at_edge = at_edge.withColumn("extra", ((beyond <= 0) | ((short > 0) & (beyond < short))).cast("int")).drop("through")
    # Without an edge there is nothing left to draw.
    others = rows.where("edge is null or cell <> edge").withColumn("extra", F.coalesce((F.col("cell") < F.col("edge")).cast("int"), F.lit(0)))
    copies = F.col("epochs") + F.col("extra")
    return others.unionByName(at_edge).select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents, labelled quality as the weight."""
    return mix(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeat_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """Each document as often as the mix uses it, with its own columns.

    Repeated rows of one doc_id are all used as often as the most used one.
    """
    copies = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
