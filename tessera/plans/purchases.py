"""Cleaning and sales reports of the purchase log.

``clean_log`` is one projection: it reads the time, applies the repair rules
(given as data) and moves the repaired columns to the end.  It removes no
row and needs no shuffle.  The reports group the cleaned rows.

Each job has the signature ``(spark, folder) -> DataFrame``; ``folder``
holds the ``purchases`` table.  ``*_SQL`` constants state the results in
DuckDB SQL over a ``purchases`` view.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import as_timestamp
from tessera.functions.text import fold_value
from tessera.operators.analytics import top_k
from tessera.operators.cleaning import RepairRules
from tessera.operators.pairs import frequent_pairs, item_pairs
from tessera.operators.quantiles import exact_median
from tessera.operators.reshape import add_row_index
from tessera.operators.sessions import sessionize
from tessera.operators.spelling import likely_meant
from tessera.session import fresh_path, stored, use_utc
from tessera.sources.csv import read_csv_dataset, write_csv
from tessera.sources.tables import read_table

# The purchase log's repair rules: exact, case-sensitive replacements, and
# the id given to rows without a buyer.
DEFAULT_RULES = {
    "Country": {"replace": {"Japane": "Japan"}},
    "user_id": {"replace": {"ca86d17200": "ca86d172"}, "null_default": "00000000"},
}

CLEAN_SCHEMA = "timestamp timestamp, item_id bigint, price double, Country string, user_id string"

# --------------------------------------------------------------------------
# DuckDB statements of the results.

CLEAN_CTE = r"""
clean AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN try_strptime(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' '),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS timestamp,
    item_id, price,
    CASE WHEN Country = 'Japane' THEN 'Japan' ELSE Country END AS Country,
    CASE WHEN user_id IS NULL THEN '00000000' WHEN user_id = 'ca86d17200' THEN 'ca86d172' ELSE user_id END AS user_id
  FROM purchases
)"""

CLEAN_PURCHASES_SQL = "WITH " + CLEAN_CTE + "\nSELECT timestamp, item_id, price, Country, user_id FROM clean"

PURCHASE_REPAIR_AUDIT_SQL = "WITH " + CLEAN_CTE + r""",
flags AS (
  SELECT p.timestamp IS NOT NULL AND c.timestamp IS NULL AS unparsed, p.timestamp IS NULL AS tnull,
         coalesce(p.Country = 'Japane', false) AS cfix, coalesce(p.user_id = 'ca86d17200', false) AS ufix,
         p.user_id IS NULL AS udef
  FROM (SELECT row_number() OVER () AS rn, * FROM purchases) p
  JOIN (SELECT row_number() OVER () AS rn, * FROM clean) c USING (rn)
)
SELECT rule, n, n / (SELECT count(*) FROM purchases) AS share FROM (
  SELECT 'timestamp_unparsed' AS rule, count(*) FILTER (WHERE unparsed) AS n FROM flags UNION ALL
  SELECT 'timestamp_null', count(*) FILTER (WHERE tnull) FROM flags UNION ALL
  SELECT 'country_fixed', count(*) FILTER (WHERE cfix) FROM flags UNION ALL
  SELECT 'user_id_fixed', count(*) FILTER (WHERE ufix) FROM flags UNION ALL
  SELECT 'user_id_defaulted', count(*) FILTER (WHERE udef) FROM flags
)"""

PURCHASES_BAD_TIMESTAMPS_SQL = r"""
SELECT timestamp, user_id, item_id, Country, price,
       CASE WHEN timestamp IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM purchases
WHERE timestamp IS NULL
   OR NOT regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR try_strptime(replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NULL"""

COUNTRY_VALUE_PROFILE_SQL = r"""
WITH v AS (
  SELECT Country, count(*) AS n, nfc_normalize(lower(regexp_replace(Country, '^\s+|\s+$', '', 'g'))) AS norm
  FROM purchases GROUP BY Country
)
SELECT Country, n, norm, CAST(sum(n) OVER (PARTITION BY norm) AS BIGINT) AS n_norm,
       count(*) OVER (PARTITION BY norm) AS variants
FROM v"""

DAILY_REVENUE_BY_COUNTRY_SQL = "WITH " + CLEAN_CTE + """
SELECT CAST(timestamp AS DATE) AS day, Country, count(*) AS n, sum(price) AS revenue, count(DISTINCT user_id) AS buyers
FROM clean WHERE timestamp IS NOT NULL
GROUP BY CAST(timestamp AS DATE), Country"""

TOP_BUYERS_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, sum(price) AS spend, count(*) AS n
FROM clean GROUP BY user_id HAVING sum(price) IS NOT NULL
ORDER BY spend DESC, user_id ASC
LIMIT 20"""

DISTINCT_CLEAN_PURCHASES_SQL = "WITH " + CLEAN_CTE + """
SELECT timestamp, item_id, price, Country, user_id, count(*) AS copies
FROM clean GROUP BY ALL"""

ITEM_DAILY_SALES_SQL = "WITH " + CLEAN_CTE + """
SELECT item_id, CAST(timestamp AS DATE) AS day, count(*) AS n, sum(price) AS revenue,
       count(DISTINCT user_id) AS buyers, count(DISTINCT Country) AS countries
FROM clean WHERE timestamp IS NOT NULL
GROUP BY item_id, CAST(timestamp AS DATE)"""

PRICE_OUTLIERS_SQL = """
WITH med AS (SELECT item_id, median(price) FILTER (WHERE price > 0) AS med FROM purchases GROUP BY item_id)
SELECT p.timestamp, p.user_id, p.item_id, p.price, m.med
FROM purchases p JOIN med m USING (item_id)
WHERE p.price IS NOT NULL AND m.med IS NOT NULL AND (p.price <= 0 OR p.price > 100 * m.med)"""

BUYER_SESSIONS_SQL = "WITH " + CLEAN_CTE + """,
ordered AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS new
  FROM clean WHERE timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
)
SELECT user_id, min(timestamp) AS start, max(timestamp) AS "end", count(*) AS n, sum(price) AS spend,
       count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, sid"""

ITEMS_BOUGHT_TOGETHER_SQL = "WITH " + CLEAN_CTE + """,
baskets AS (
  SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day, item_id FROM clean
  WHERE timestamp IS NOT NULL AND user_id <> '00000000'
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets
FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
ORDER BY baskets DESC, item_a, item_b
LIMIT 50"""

PURCHASE_REPEAT_BUYERS_SQL = "WITH " + CLEAN_CTE + """,
days AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM clean WHERE timestamp IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT d.day, count(*) AS buyers, count(*) FILTER (WHERE d.day = f.first_day) AS new_buyers,
       count(*) FILTER (WHERE d.day > f.first_day) AS returning_buyers
FROM days d JOIN firsts f USING (user_id) GROUP BY d.day"""

BUYER_ID_REPAIRS_SQL = r"""
WITH ids AS (SELECT user_id, count(*) AS n FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id),
trimmed AS (
  SELECT user_id, n, lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS id
  FROM ids WHERE NOT regexp_full_match(user_id, '[0-9a-f]{8}')),
proposals AS (
  SELECT user_id, n, CASE WHEN length(id) = 10 AND id LIKE '%00' THEN left(id, 8) ELSE id END AS id FROM trimmed)
SELECT p.user_id, p.n, CASE WHEN regexp_full_match(p.id, '[0-9a-f]{8}') THEN p.id END AS proposed,
       CASE WHEN regexp_full_match(p.id, '[0-9a-f]{8}') THEN coalesce(i.n, 0) ELSE 0 END AS n_proposed
FROM proposals p LEFT JOIN ids i ON i.user_id = p.id"""

BUYER_SEGMENTS_SQL = "WITH " + CLEAN_CTE + """,
buyers AS (
  SELECT user_id, max(CAST(timestamp AS DATE)) AS last_day, count(*) AS n,
         CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) AS BIGINT) AS spend_cents
  FROM clean WHERE timestamp IS NOT NULL AND user_id <> '00000000' GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS INT) AS monetary
FROM buyers"""

# --------------------------------------------------------------------------
# Cleaning.


def load_rules(rules: dict | str | None = None) -> RepairRules:
    """Repair rules from a dict, a JSON file path, or the defaults."""
    if rules is None:
        return RepairRules.from_dict(DEFAULT_RULES)
    if isinstance(rules, str):
        with open(rules, encoding="utf-8") as fh:
            rules = json.load(fh)
    return RepairRules.from_dict(rules)


def clean_log(raw: DataFrame, rules: RepairRules | None = None) -> DataFrame:
    """Type the time and repair the ruled columns; every row is kept.

    The output column order is the raw order without the repaired columns,
    followed by the repaired columns in rule order.
    """
    rules = rules or load_rules()
    typed = raw.withColumn("timestamp", as_timestamp("timestamp"))
    return rules.apply(typed, move_last=True)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return clean_log(read_table(spark, folder, "purchases"))


def clean_purchases(spark: SparkSession, folder: str, out: str | None = None, rules: dict | str | None = None) -> DataFrame:
    """The daily cleaning job: raw log in, cleaned CSV export out (replaced).

    Returns the export as read back with its declared schema.
    """
    use_utc(spark)
    out = out or fresh_path(spark, "purchases", "clean")
    write_csv(clean_log(read_table(spark, folder, "purchases"), load_rules(rules)), out)
    return read_csv_dataset(spark, out, CLEAN_SCHEMA)


def purchase_repair_audit(spark: SparkSession, folder: str, rules: dict | str | None = None) -> DataFrame:
    """How many rows each cleaning rule changed, and their share of all rows.

    Five rules, always reported: unreadable and missing times, corrected
    countries, corrected buyer ids and defaulted (missing) buyer ids.
    """
    use_utc(spark)
    raw = read_table(spark, folder, "purchases")
    loaded = load_rules(rules)
    country, user = loaded.columns["Country"], loaded.columns["user_id"]
    unparsed = F.col("timestamp").isNotNull() & as_timestamp("timestamp").isNull()
    fixed_id = F.col("user_id").isin(list(user.replace)) if user.replace else F.lit(False)

    def n(cond):
        return F.count(F.when(F.coalesce(cond, F.lit(False)), 1))

    counts = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        n(unparsed).alias("timestamp_unparsed"),
        n(F.col("timestamp").isNull()).alias("timestamp_null"),
        n(country.changes("Country")).alias("country_fixed"),
        n(fixed_id).alias("user_id_fixed"),
        n(F.col("user_id").isNull() if user.null_default is not None else F.lit(False)).alias("user_id_defaulted"),
    )
    names = ["timestamp_unparsed", "timestamp_null", "country_fixed", "user_id_fixed", "user_id_defaulted"]
    long = counts.unpivot("_total", names, "rule", "n")
    return long.select("rule", F.col("n").cast("bigint").alias("n"), F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).alias("share"))


def bad_timestamps(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is missing or unreadable, with the reason."""
    bad = raw.where(as_timestamp("timestamp").isNull())
    reason = F.when(F.col("timestamp").isNull(), F.lit("missing")).otherwise(F.lit("unreadable"))
    return bad.select("timestamp", "user_id", "item_id", "Country", "price", reason.alias("reason"))


def purchases_bad_timestamps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine rows whose time cannot be read, beside the cleaned export."""
    use_utc(spark)
    out = out or fresh_path(spark, "purchases", "quarantine")
    bad_timestamps(read_table(spark, folder, "purchases")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def country_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Country spellings with their counts and their folded form.

    Folding (trim, lower-case, NFC) runs once per distinct raw value, after
    the counting aggregation.
    """
    raw = read_table(spark, folder, "purchases")
    per_value = raw.groupBy("Country").agg(F.count(F.lit(1)).alias("n")).withColumn("norm", fold_value("Country"))
    # One row per distinct raw value here, so a window per folded value is small.
    w = Window.partitionBy("norm")
    return per_value.select(
        "Country", "n", "norm", F.sum("n").over(w).cast("bigint").alias("n_norm"), F.count(F.lit(1)).over(w).alias("variants")
    )


# --------------------------------------------------------------------------
# Sales reports.


def timed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder).where(F.col("timestamp").isNotNull())


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, revenue and distinct buyers per UTC day and cleaned country."""
    return timed(spark, folder).groupBy(F.to_date("timestamp").alias("day"), "Country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"), F.countDistinct("user_id").alias("buyers")
    )


def item_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, revenue, buyers and countries per item and UTC day."""
    return timed(spark, folder).groupBy("item_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("revenue"),
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct("Country").alias("countries"),
    )


def purchase_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: buyers, first-time buyers and buyers who bought on an earlier day.

    Buyers are cleaned ids ('00000000' counts as one buyer).  One row per
    (buyer, day) is kept, so even the busiest buyer adds at most one row per
    day; the first day per buyer is a second, smaller aggregation.
    """
    days = timed(spark, folder).select("user_id", F.to_date("timestamp").alias("day")).distinct()
    firsts = days.groupBy("user_id").agg(F.min("day").alias("_first"))
    joined = days.join(firsts, "user_id")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_buyers"),
        F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("returning_buyers"),
    )


def top_buyers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k buyers with the highest total spend (ties by user_id)."""
    spend = cleaned(spark, folder).groupBy("user_id").agg(F.sum("price").alias("spend"), F.count(F.lit(1)).alias("n"))
    return top_k(spend.where(F.col("spend").isNotNull()), [F.col("spend").desc(), F.col("user_id").asc()], k)


def distinct_clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log with exact repeats collapsed; ``copies`` counts them."""
    clean = cleaned(spark, folder)
    return clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("copies"))


def approx_daily_buyers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct buyers (HyperLogLog++) per UTC day."""
    return timed(spark, folder).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("user_id", rsd).alias("buyers")
    )


def buyer_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each buyer's purchases grouped into sessions split by gaps over 30 minutes."""
    rows = sessionize(timed(spark, folder).select("user_id", "item_id", "price", "timestamp"), "user_id", "timestamp", gap_seconds, out="start")
    return rows.groupBy("user_id", "start").agg(
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("spend"),
        F.countDistinct("item_id").alias("items"),
    )


def price_outliers(spark: SparkSession, folder: str, factor: float = 100.0) -> DataFrame:
    """Rows priced at or below 0, or over ``factor`` times the item's median positive price.

    The exact median comes from range-partitioned value counts, so a busy
    item's prices are spread over several tasks instead of one.
    """
    raw = read_table(spark, folder, "purchases").where(F.col("price").isNotNull())
    med = exact_median(raw, "item_id", F.when(F.col("price") > 0, F.col("price")), out="med")
    joined = raw.join(med.withColumnRenamed("item_id", "_item"), F.col("item_id").eqNullSafe(F.col("_item")))
    flagged = joined.where((F.col("price") <= 0) | (F.col("price") > F.col("med") * factor))
    return flagged.select("timestamp", "user_id", "item_id", "price", "med")


def items_bought_together(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k item pairs found together in the most baskets (buyer and UTC day).

    The count is pruned first, exactly.  The pairs among the few most bought
    items are counted alone; the k-th largest of these counts is a lower
    bound for the result.  Then only pairs that can reach it are counted.
    Baskets of one item hold no pair and support none.
    """
    clean = timed(spark, folder).where((F.col("user_id") != "00000000") & F.col("item_id").isNotNull())
    basket = ["user_id", "day"]
    bought = stored(clean.select("user_id", F.to_date("timestamp").alias("day"), "item_id").distinct(), "baskets")
    several = bought.groupBy(*basket).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    baskets = stored(bought.join(several, basket), "shared_baskets")
    order = [F.col("baskets").desc(), F.col("item_a").asc(), F.col("item_b").asc()]

    # 2 * sqrt(k) items have about 2 * k pairs.
    popular = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("_s")).orderBy(F.desc("_s"), "item_id").limit(2 * math.isqrt(k) + 2)
    among = item_pairs(baskets.join(popular, "item_id", "left_semi"), basket, "item_id").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    bound = among.orderBy(*order).limit(k).agg(F.min("baskets").alias("low"), F.count(F.lit(1)).alias("n")).first()
    low = bound["low"] if bound["n"] == k else 1
    return top_k(frequent_pairs(baskets, basket, "item_id", "size", low).withColumnRenamed("n", "baskets"), order, k)


def buyer_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed buyer ids, and the well-formed id that each stands for.

    Finds candidates for the repair rules: stray white space, upper case and
    an appended ``00``.  ``n_proposed`` tells how often the proposed id
    itself occurs; without a well-formed proposal it is 0.
    """
    ids = read_table(spark, folder, "purchases").where("user_id is not null").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    well_formed = lambda c: F.regexp_like(c, F.lit(r"\A[0-9a-f]{8}\z"))
    tidy = F.lower(F.regexp_replace("user_id", r"\A\s+|\s+\z", ""))
    tidy = F.when((F.length(tidy) == 10) & F.endswith(tidy, F.lit("00")), F.left(tidy, F.lit(8))).otherwise(tidy)
    malformed = ids.where(~well_formed(F.col("user_id"))).withColumn("proposed", F.when(well_formed(tidy), tidy))
    known = ids.select(F.col("user_id").alias("proposed"), F.col("n").alias("_n"))
    return malformed.join(known, "proposed", "left").select("user_id", "n", "proposed", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_proposed"))


def _score(buyers: DataFrame, measure: str, total: int, groups: int = 5) -> Column:
    """1 plus the whole part of ``groups`` times the share of buyers below.

    A value is in a higher group once it exceeds the buyer at that group's
    edge, so ordering the buyers once and reading the few edges is enough.
    """
    edges = [-(-k * total // groups) - 1 for k in range(1, groups)]
    ordered = add_row_index(buyers.select(measure, "user_id"), [measure, "user_id"], "_at")
    at = {r["_at"]: r[measure] for r in ordered.where(F.col("_at").isin(edges)).collect()}
    return sum((F.col(measure) > F.lit(at[e])).cast("int") for e in edges if e in at) + F.lit(1)


def misspelt_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country values that are probably misspelt, with the value each one stands for.

    Meant for extending the repair rules; values are compared exactly.
    """
    counts = read_table(spark, folder, "purchases").where(F.col("Country").isNotNull()).groupBy("Country").agg(F.count(F.lit(1)).alias("n"))
    return likely_meant(counts, "Country", "n")


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored 1 to 5 by recency, frequency and spend.

    Equal values get equal scores.  Rows without a time or a buyer are left
    out; spend is summed in whole cents, refunds as negative amounts.
    """
    cents = F.round(F.col("price") * 100).cast("bigint")
    rows = timed(spark, folder).where(F.col("user_id") != "00000000")
    buyers = rows.groupBy("user_id").agg(
        F.to_date(F.max("timestamp")).alias("last_day"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("spend_cents")
    )
    buyers = stored(buyers, "buyers")
    total = buyers.count()
    scores = {"recency": "last_day", "frequency": "n", "monetary": "spend_cents"}
    return buyers.select("*", *[_score(buyers, measure, total).cast("int").alias(name) for name, measure in scores.items()])
