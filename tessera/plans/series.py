"""The wide cumulative time series: staging, typing and derived reports.

Inputs are two wide tables, one per measure (confirmed cases, deaths): one
row per location, one column per day holding the running total.

``stage`` joins the tables once, at the width of one row per location:
each confirmed row picks the first deaths row of the same location (by file
position), and a single ``posexplode`` then emits one long row per location
and day carrying both measures.  Joining after unpivoting would shuffle
every (location, day) cell twice instead.

The long ``index`` is ``day_position * R + row_position`` with ``R`` the
confirmed row count (a scalar subquery) and row positions read from the
files themselves - no global numbering pass.

Series windows are partitioned by location, and a location has one row per
day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import parse_short_date
from tessera.operators.analytics import top_k_per_group
from tessera.operators.reshape import with_file_position
from tessera.operators.timeseries import cumulative_to_delta, day_number
from tessera.session import fresh_path, use_utc
from tessera.sources.csv import read_csv_dataset, write_csv
from tessera.sources.tables import read_table

SERIES_KEY = ["Province_and_State", "Country"]
LOCATION = ["Province_State", "Country_Region"]
NO_PROVINCE = "-"
ID_COLUMNS = ["Province_State", "Country_Region", "Lat", "Long"]

STAGED_SCHEMA = (
    "index bigint, Province_and_State string, Country string, Lat double, Long double, "
    "Date string, Confirmed bigint, Death bigint"
)
TYPED_SCHEMA = (
    "index bigint, Province_and_State string, Country string, Lat double, Long double, "
    "Date timestamp, Confirmed int, Death int"
)

# --------------------------------------------------------------------------
# DuckDB statements of the results.  The day position is the day's distance
# from the first day column; the tables' day columns are consecutive days.

STAGED_CTE = r"""
c AS (SELECT (row_number() OVER ()) - 1 AS r, * FROM confirmed_wide),
rc AS (SELECT count(*) AS n FROM confirmed_wide),
cl AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (Confirmed FOR label IN (COLUMNS('^d_')))),
d AS (SELECT (row_number() OVER ()) - 1 AS pos, * FROM deaths_wide),
dfirst AS (SELECT * EXCLUDE (pos) FROM d
           QUALIFY row_number() OVER (PARTITION BY coalesce(Province_State, '-'), Country_Region ORDER BY pos) = 1),
dl AS (SELECT * FROM dfirst UNPIVOT INCLUDE NULLS (Death FOR label IN (COLUMNS('^d_')))),
first_day AS (SELECT min(make_date(2000 + CAST(split_part(label, '_', 4) AS INT), CAST(split_part(label, '_', 2) AS INT),
                                   CAST(split_part(label, '_', 3) AS INT))) AS d0 FROM cl),
staged AS (
  SELECT CAST(date_diff('day', (SELECT d0 FROM first_day),
                        make_date(2000 + CAST(split_part(cl.label, '_', 4) AS INT), CAST(split_part(cl.label, '_', 2) AS INT),
                                  CAST(split_part(cl.label, '_', 3) AS INT))) * (SELECT n FROM rc) + cl.r AS BIGINT) AS index,
         coalesce(cl.Province_State, '-') AS Province_and_State, cl.Country_Region AS Country, cl.Lat, cl.Long,
         replace(substr(cl.label, 3), '_', '/') AS Date, CAST(cl.Confirmed AS BIGINT) AS Confirmed, CAST(dl.Death AS BIGINT) AS Death
  FROM cl LEFT JOIN dl ON coalesce(cl.Province_State, '-') = coalesce(dl.Province_State, '-')
                      AND cl.Country_Region = dl.Country_Region AND cl.label = dl.label
),
typed AS (
  SELECT index, Province_and_State, Country, Lat, Long,
         make_timestamp(2000 + CAST(split_part(Date, '/', 3) AS INT), CAST(split_part(Date, '/', 1) AS INT),
                        CAST(split_part(Date, '/', 2) AS INT), 0, 0, 0) AS Date,
         TRY_CAST(Confirmed AS INTEGER) AS Confirmed, TRY_CAST(Death AS INTEGER) AS Death
  FROM staged
),
inc AS (
  SELECT *, Confirmed - coalesce(lag(Confirmed) OVER w, 0) AS Confirm_today,
            Death - coalesce(lag(Death) OVER w, 0) AS Death_today
  FROM typed WINDOW w AS (PARTITION BY Province_and_State, Country ORDER BY Date, index)
),
cdt AS (
  SELECT Country, Date, CAST(sum(Confirmed) AS BIGINT) AS confirmed, CAST(sum(Death) AS BIGINT) AS deaths,
         CAST(sum(Confirm_today) AS BIGINT) AS new_cases, CAST(sum(Death_today) AS BIGINT) AS new_deaths,
         count(*) AS n_locations
  FROM inc GROUP BY Country, Date
)"""

STAGE_SERIES_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"
TYPE_SERIES_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM typed"
ALL_DAILY_INCREMENTS_SQL = "WITH " + STAGED_CTE + """
SELECT index, Province_and_State, Country, Date, Confirmed, Death, Confirm_today, Death_today FROM inc"""
COUNTRY_DAILY_INCREMENTS_SQL = "WITH " + STAGED_CTE + """
SELECT index, Country, Lat, Long, Date, Confirmed, Death, Confirm_today, Death_today FROM inc WHERE Country = 'Thailand'"""
COUNTRY_DAILY_TOTALS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM cdt"
GLOBAL_DAILY_TOTALS_SQL = "WITH " + STAGED_CTE + """
SELECT Date, CAST(sum(Confirmed) AS BIGINT) AS confirmed, CAST(sum(Death) AS BIGINT) AS deaths,
       CAST(sum(Confirm_today) AS BIGINT) AS new_cases, CAST(sum(Death_today) AS BIGINT) AS new_deaths,
       count(*) FILTER (WHERE Confirmed IS NULL) AS n_missing
FROM inc GROUP BY Date"""
SEVEN_DAY_AVERAGE_SQL = "WITH " + STAGED_CTE + """
SELECT index, Province_and_State, Country, Date,
       avg(Confirm_today) OVER w AS avg7_cases, avg(Death_today) OVER w AS avg7_deaths,
       CAST(count(Confirm_today) OVER w AS INTEGER) AS n_days
FROM inc
WINDOW w AS (PARTITION BY Province_and_State, Country ORDER BY Date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
SERIES_PEAKS_SQL = "WITH " + STAGED_CTE + """,
peaks AS (SELECT Province_and_State, Country, max(Confirm_today) AS peak_cases, CAST(sum(Confirm_today) AS BIGINT) AS total_new
          FROM inc WHERE Confirm_today IS NOT NULL GROUP BY ALL),
peak_dates AS (SELECT i.Province_and_State, i.Country, min(i.Date) AS peak_date FROM inc i JOIN peaks p
               ON i.Province_and_State = p.Province_and_State AND i.Country = p.Country AND i.Confirm_today = p.peak_cases GROUP BY ALL),
last_conf AS (SELECT Province_and_State, Country, arg_max(Confirmed, (epoch_us(Date), index)) AS last_confirmed
              FROM inc WHERE Confirmed IS NOT NULL GROUP BY ALL)
SELECT p.Province_and_State, p.Country, d.peak_date, p.peak_cases, l.last_confirmed, p.total_new
FROM peaks p JOIN peak_dates d USING (Province_and_State, Country) LEFT JOIN last_conf l USING (Province_and_State, Country)"""
CASE_FATALITY_LATEST_SQL = "WITH " + STAGED_CTE + """
SELECT Country, max(Date) AS as_of, arg_max(confirmed, Date) AS confirmed, arg_max(deaths, Date) AS deaths,
       CASE WHEN arg_max(confirmed, Date) = 0 THEN NULL ELSE arg_max(deaths, Date) / arg_max(confirmed, Date) END AS fatality
FROM cdt WHERE confirmed IS NOT NULL GROUP BY Country"""
NEGATIVE_REVISIONS_SQL = "WITH " + STAGED_CTE + """
SELECT index, Province_and_State, Country, Date, 'Confirmed' AS measure, Confirmed AS total, Confirm_today AS "drop"
FROM inc WHERE Confirm_today < 0
UNION ALL
SELECT index, Province_and_State, Country, Date, 'Death', Death, Death_today FROM inc WHERE Death_today < 0"""
FIRST_CASE_DATES_SQL = "WITH " + STAGED_CTE + """
SELECT Province_and_State, Country, min(Date) FILTER (WHERE Confirmed > 0) AS first_case,
       min(Date) FILTER (WHERE Death > 0) AS first_death,
       CAST(date_diff('day', min(Date) FILTER (WHERE Confirmed > 0), min(Date) FILTER (WHERE Death > 0)) AS INTEGER) AS days_between
FROM typed GROUP BY Province_and_State, Country"""
MONTHLY_NEW_CASES_SQL = "WITH " + STAGED_CTE + """
SELECT Country, CAST(date_trunc('month', Date) AS DATE) AS month, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS days
FROM cdt GROUP BY Country, date_trunc('month', Date)"""
WEEKLY_CTE = """,
weekly AS (SELECT Country, CAST(date_trunc('week', Date) AS DATE) AS week, CAST(sum(new_cases) AS BIGINT) AS new_cases_week
           FROM cdt GROUP BY Country, date_trunc('week', Date) HAVING sum(new_cases) IS NOT NULL)"""
WEEKLY_COUNTRY_RANKING_SQL = "WITH " + STAGED_CTE + WEEKLY_CTE + """
SELECT week, CAST(rank AS INTEGER) AS rank, Country, new_cases_week FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY new_cases_week DESC, Country) AS rank FROM weekly
) WHERE rank <= 10"""
WEEKLY_GROWTH_RATE_SQL = "WITH " + STAGED_CTE + WEEKLY_CTE + """
SELECT w.Country, w.week, w.new_cases_week, p.new_cases_week AS prev_week_cases,
       CASE WHEN p.new_cases_week > 0 THEN w.new_cases_week / p.new_cases_week END AS growth
FROM weekly w LEFT JOIN weekly p ON p.Country = w.Country AND p.week = w.week - INTERVAL 7 DAYS"""
INCREMENT_ANOMALIES_SQL = "WITH " + STAGED_CTE + """,
stats AS (
  SELECT *, count(Confirm_today) OVER w AS nb, avg(Confirm_today) OVER w AS baseline_mean,
         stddev_pop(Confirm_today) OVER w AS baseline_sd
  FROM inc
  WINDOW w AS (PARTITION BY Province_and_State, Country ORDER BY Date
               RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT index, Province_and_State, Country, Date, Confirm_today, baseline_mean, baseline_sd
FROM stats WHERE Confirm_today IS NOT NULL AND nb >= 14 AND Confirm_today > baseline_mean + 3 * baseline_sd AND Confirm_today > 0"""
SERIES_REPORTING_LAG_SQL = "WITH " + STAGED_CTE + """,
marked AS (
  SELECT *, max(Confirmed) OVER (PARTITION BY Province_and_State, Country ORDER BY Date, index
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM typed WHERE Confirmed IS NOT NULL
),
flagged AS (SELECT *, coalesce(Confirmed < mark, false) AS in_dip FROM marked),
starts AS (
  SELECT *, CASE WHEN in_dip AND NOT coalesce(lag(in_dip) OVER (PARTITION BY Province_and_State, Country ORDER BY Date, index), false)
                 THEN 1 ELSE 0 END AS opens
  FROM flagged
),
runs AS (
  SELECT *, sum(opens) OVER (w ROWS UNBOUNDED PRECEDING) AS run,
         min(CASE WHEN NOT in_dip THEN Date END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
  FROM starts WINDOW w AS (PARTITION BY Province_and_State, Country ORDER BY Date, index)
)
SELECT Province_and_State, Country, min(Date) AS dip_start, CAST(min(Confirmed) AS INTEGER) AS low, CAST(max(mark) AS INTEGER) AS mark,
       min(next_ok) AS recovered, CAST(date_diff('day', min(Date), min(next_ok)) AS INTEGER) AS days_to_recover
FROM runs WHERE in_dip GROUP BY Province_and_State, Country, run"""
MEASURE_ALIGNMENT_CHECK_SQL = """
WITH c AS (SELECT (row_number() OVER ()) - 1 AS pos, Province_State, Country_Region FROM confirmed_wide),
d AS (SELECT (row_number() OVER ()) - 1 AS pos, Province_State, Country_Region FROM deaths_wide),
cs AS (SELECT Province_State, Country_Region, count(*) AS n, min(pos) AS p FROM c GROUP BY ALL),
ds AS (SELECT Province_State, Country_Region, count(*) AS n, min(pos) AS p FROM d GROUP BY ALL)
SELECT coalesce(cs.Province_State, ds.Province_State) AS Province_State, coalesce(cs.Country_Region, ds.Country_Region) AS Country_Region,
       coalesce(cs.n, 0) AS n_confirmed, coalesce(ds.n, 0) AS n_deaths, cs.p AS pos_confirmed, ds.p AS pos_deaths,
       coalesce(cs.p = ds.p, false) AS same_position
FROM cs FULL JOIN ds ON cs.Province_State IS NOT DISTINCT FROM ds.Province_State AND cs.Country_Region = ds.Country_Region"""
MISSING_REPORTS_SQL = """
WITH c AS (SELECT * FROM (SELECT (row_number() OVER ()) AS rid, * FROM confirmed_wide) UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^d_')))),
d AS (SELECT * FROM (SELECT (row_number() OVER ()) AS rid, * FROM deaths_wide) UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^d_')))),
u AS (SELECT 'Confirmed' AS measure, * FROM c UNION ALL SELECT 'Death', * FROM d)
SELECT measure, Province_State, Country_Region, count(DISTINCT rid) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       min(make_timestamp(2000 + CAST(split_part(label, '_', 4) AS INT), CAST(split_part(label, '_', 2) AS INT),
                          CAST(split_part(label, '_', 3) AS INT), 0, 0, 0)) FILTER (WHERE v IS NULL) AS first_missing
FROM u GROUP BY measure, Province_State, Country_Region"""

# --------------------------------------------------------------------------
# Staging and typing.


def day_columns(wide: DataFrame) -> list[str]:
    """The day columns: every column after ``Long``, in file order."""
    cols = wide.columns
    return cols[cols.index("Long") + 1:]


def label_of(column: str) -> str:
    """``d_3_1_20`` -> ``3/1/20``."""
    name = column[2:] if column.startswith("d_") else column
    return name.replace("_", "/")


def _province_key(col: str = "Province_State") -> Column:
    return F.coalesce(F.col(col), F.lit(NO_PROVINCE))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cells_array(wide: DataFrame, days: list[str]) -> Column:
    """The day cells of a wide row as one bigint array, in ``days`` order.

    Built as one SQL expression: a wide table has hundreds of day columns,
    and one Column call per cell would cost a driver round trip each.
    """
    types = dict(wide.dtypes)
    items = []
    for c in days:
        if c not in types:
            items.append("CAST(NULL AS BIGINT)")
        elif types[c] == "bigint":
            items.append(_quote(c))
        else:
            items.append(f"TRY_CAST({_quote(c)} AS BIGINT)")
    return F.expr("array(" + ", ".join(items) + ")")


def labels_array(days: list[str]) -> Column:
    """The day labels as a literal array (``d_3_1_20`` -> ``3/1/20``)."""
    return F.expr("array(" + ", ".join("'" + label_of(c).replace("'", "''") + "'" for c in days) + ")")


def stage(measures: Mapping[str, DataFrame], position: str | None = None) -> DataFrame:
    """Wide tables, one per measure -> one long row per location and day.

    The first measure gives the locations and days; the others are matched by
    location, never by row position, and are NULL where a location is
    missing.  Row positions come from the parquet files, or from a column
    named ``position`` for tables read otherwise (from URLs, say).
    """
    (first, wide), *others = measures.items()
    days = [c for c in day_columns(wide) if c != position]

    def located(table: DataFrame, *columns: str) -> DataFrame:
        rows = table.withColumn("_r", F.col(position)) if position else with_file_position(table, "_r")
        return rows.select("_r", _province_key().alias("_pk"), "Country_Region", *columns, cells_array(table, days).alias("_cells"))

    joined = located(wide, "Lat", "Long")
    n_rows = wide.select(F.count(F.lit(1))).scalar()
    for name, table in others:
        first_rows = located(table).groupBy("_pk", "Country_Region").agg(F.min_by("_cells", "_r").alias(f"_cells_{name}"))
        joined = joined.join(first_rows, ["_pk", "Country_Region"], "left")
    long = joined.select("*", F.posexplode("_cells").alias("_d", "_total"))
    return long.select(
        (F.col("_d").cast("bigint") * n_rows + F.col("_r")).alias("index"),
        F.col("_pk").alias("Province_and_State"),
        F.col("Country_Region").alias("Country"),
        F.col("Lat").cast("double").alias("Lat"),
        F.col("Long").cast("double").alias("Long"),
        F.get(labels_array(days), F.col("_d")).alias("Date"),
        F.col("_total").alias(first),
        *[F.get(F.col(f"_cells_{name}"), F.col("_d")).alias(name) for name, _ in others],
    )


def type_staged(staged: DataFrame) -> DataFrame:
    """Totals to 32-bit integers (NULL when out of range), labels to midnight timestamps."""
    ids = ["index", "Province_and_State", "Country", "Lat", "Long"]
    measures = [c for c in staged.columns if c not in (*ids, "Date")]
    return staged.select(*ids, parse_short_date("Date").alias("Date"), *[F.col(m).try_cast("int").alias(m) for m in measures])


def add_increments(typed: DataFrame) -> DataFrame:
    """Daily increments per series (location), ordered by date then index."""
    return cumulative_to_delta(typed, {"Confirmed": "Confirm_today", "Death": "Death_today"}, ["Date", "index"], SERIES_KEY)


def wide_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "confirmed_wide"), read_table(spark, folder, "deaths_wide")


def staged_series(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    confirmed, deaths = wide_tables(spark, folder)
    return stage({"Confirmed": confirmed, "Death": deaths})


def typed_series(spark: SparkSession, folder: str) -> DataFrame:
    return type_staged(staged_series(spark, folder))


def increments(spark: SparkSession, folder: str) -> DataFrame:
    return add_increments(typed_series(spark, folder))


def stage_series(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage the long table of running totals (index first), replacing the staging table."""
    target = target or fresh_path(spark, "series", "staged")
    staged_series(spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def type_series(spark: SparkSession, folder: str, export: str | None = None) -> DataFrame:
    """Type the staged table and replace the global CSV export.

    Returns the export read back with its declared schema.
    """
    export = export or fresh_path(spark, "series", "global")
    write_csv(typed_series(spark, folder), export)
    return read_csv_dataset(spark, export, TYPED_SCHEMA)


def country_increments(typed: DataFrame, country: str) -> DataFrame:
    """One country's daily increments; the province is used for the series key, then dropped."""
    inc = add_increments(typed.where(F.col("Country") == F.lit(country)))
    return inc.select("index", "Country", "Lat", "Long", "Date", "Confirmed", "Death", "Confirm_today", "Death_today")


def country_daily_increments(spark: SparkSession, folder: str, country: str = "Thailand", out: str | None = None) -> DataFrame:
    """Daily new cases and deaths of one country, from the global export.

    Reads the global export back with its declared schema (writing it first
    from ``folder``) and replaces the country export.
    """
    root = out or fresh_path(spark, "series")
    typed = type_series(spark, folder, f"{root}/global")
    result = country_increments(typed, country)
    write_csv(result, f"{root}/country")
    return read_csv_dataset(spark, f"{root}/country", result.schema)


def all_daily_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases and deaths for every location."""
    return increments(spark, folder).select(
        "index", "Province_and_State", "Country", "Date", "Confirmed", "Death", "Confirm_today", "Death_today"
    )


# --------------------------------------------------------------------------
# Derived reports.


def daily_totals_by_country(inc: DataFrame) -> DataFrame:
    return inc.groupBy("Country", "Date").agg(
        F.sum("Confirmed").cast("bigint").alias("confirmed"),
        F.sum("Death").cast("bigint").alias("deaths"),
        F.sum("Confirm_today").cast("bigint").alias("new_cases"),
        F.sum("Death_today").cast("bigint").alias("new_deaths"),
        F.count(F.lit(1)).alias("n_locations"),
    )


def country_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals and increments per country and day, summing provinces."""
    return daily_totals_by_country(increments(spark, folder))


def global_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """World running totals and increments per day, with missing reports counted."""
    return increments(spark, folder).groupBy("Date").agg(
        F.sum("Confirmed").cast("bigint").alias("confirmed"),
        F.sum("Death").cast("bigint").alias("deaths"),
        F.sum("Confirm_today").cast("bigint").alias("new_cases"),
        F.sum("Death_today").cast("bigint").alias("new_deaths"),
        F.count(F.when(F.col("Confirmed").isNull(), 1)).alias("n_missing"),
    )


def seven_day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-calendar-day mean of daily increments per location."""
    inc = increments(spark, folder).withColumn("_day", day_number("Date"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("_day").rangeBetween(-6, 0)
    return inc.select(
        "index",
        "Province_and_State",
        "Country",
        "Date",
        F.avg("Confirm_today").over(w).alias("avg7_cases"),
        F.avg("Death_today").over(w).alias("avg7_deaths"),
        F.count("Confirm_today").over(w).cast("int").alias("n_days"),
    )


def series_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: the day of most new cases (earliest on ties), last total, total new."""
    inc = increments(spark, folder)
    peak = F.max(F.when(F.col("Confirm_today").isNotNull(), F.struct(F.col("Confirm_today").alias("v"), (-F.unix_seconds("Date")).alias("k"), F.col("Date").alias("d"))))
    last = F.max(F.when(F.col("Confirmed").isNotNull(), F.struct(F.col("Date").alias("d"), F.col("index").alias("i"), F.col("Confirmed").alias("v"))))
    agg = inc.groupBy(*SERIES_KEY).agg(peak.alias("_peak"), last.alias("_last"), F.sum("Confirm_today").cast("bigint").alias("total_new"))
    return agg.where(F.col("_peak").isNotNull()).select(
        *SERIES_KEY,
        F.col("_peak.d").alias("peak_date"),
        F.col("_peak.v").alias("peak_cases"),
        F.col("_last.v").alias("last_confirmed"),
        "total_new",
    )


def case_fatality_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's latest totals and deaths per confirmed case."""
    totals = country_daily_totals(spark, folder)
    latest = F.max(F.when(F.col("confirmed").isNotNull(), F.struct(F.col("Date").alias("d"), "confirmed", "deaths")))
    agg = totals.groupBy("Country").agg(latest.alias("_l")).where(F.col("_l").isNotNull())
    return agg.select(
        "Country",
        F.col("_l.d").alias("as_of"),
        F.col("_l.confirmed").alias("confirmed"),
        F.col("_l.deaths").alias("deaths"),
        F.when(F.col("_l.confirmed") != 0, F.col("_l.deaths") / F.col("_l.confirmed")).alias("fatality"),
    )


def negative_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every day and measure on which a location's running total fell."""
    inc = increments(spark, folder)
    measures = F.array(
        F.struct(F.lit("Confirmed").alias("measure"), F.col("Confirmed").alias("total"), F.col("Confirm_today").alias("drop")),
        F.struct(F.lit("Death").alias("measure"), F.col("Death").alias("total"), F.col("Death_today").alias("drop")),
    )
    long = inc.select("index", *SERIES_KEY, "Date", F.inline(measures))
    return long.where(F.col("drop") < 0)


def series_reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Dips in each location's running total and the days until it recovers.

    A dip starts on a day whose confirmed total is below the highest earlier
    total of the location (its mark) and lasts while totals stay below the
    mark; it ends on the first later day reaching the mark (NULL if none).
    Days without a total are skipped.  Windows run per location, so each
    holds one location's days.
    """
    typed = typed_series(spark, folder).where(F.col("Confirmed").isNotNull())
    w = Window.partitionBy(*SERIES_KEY).orderBy("Date", "index")
    marked = typed.withColumn("_mark", F.max("Confirmed").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    flagged = marked.withColumn("_dip", F.coalesce(F.col("Confirmed") < F.col("_mark"), F.lit(False)))
    starts = F.col("_dip") & ~F.coalesce(F.lag("_dip").over(w), F.lit(False))
    runs = flagged.withColumns(
        {
            "_run": F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next_ok": F.min(F.when(~F.col("_dip"), F.col("Date"))).over(w.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    dips = runs.where(F.col("_dip")).groupBy(*SERIES_KEY, "_run").agg(
        F.min("Date").alias("dip_start"),
        F.min("Confirmed").alias("low"),
        F.max("_mark").alias("mark"),
        F.min("_next_ok").alias("recovered"),
    )
    return dips.select(
        *SERIES_KEY,
        "dip_start",
        F.col("low").cast("int").alias("low"),
        F.col("mark").cast("int").alias("mark"),
        "recovered",
        F.datediff(F.to_date("recovered"), F.to_date("dip_start")).cast("int").alias("days_to_recover"),
    )


def first_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First day with cases and first day with deaths of each location."""
    typed = typed_series(spark, folder)
    agg = typed.groupBy(*SERIES_KEY).agg(
        F.min(F.when(F.col("Confirmed") > 0, F.col("Date"))).alias("first_case"),
        F.min(F.when(F.col("Death") > 0, F.col("Date"))).alias("first_death"),
    )
    return agg.withColumn("days_between", F.datediff(F.to_date("first_death"), F.to_date("first_case")).cast("int"))


def monthly_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per country and calendar month."""
    totals = country_daily_totals(spark, folder)
    return totals.groupBy("Country", F.trunc(F.to_date("Date"), "month").alias("month")).agg(
        F.sum("new_cases").cast("bigint").alias("new_cases"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.count(F.lit(1)).alias("days"),
    )


def weekly_new_cases(totals: DataFrame) -> DataFrame:
    """New cases per country and ISO week (Monday); weeks with no value are dropped."""
    weekly = totals.groupBy("Country", F.to_date(F.date_trunc("week", "Date")).alias("week")).agg(
        F.sum("new_cases").cast("bigint").alias("new_cases_week")
    )
    return weekly.where(F.col("new_cases_week").isNotNull())


def weekly_country_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k countries with the most new cases in each week."""
    weekly = weekly_new_cases(country_daily_totals(spark, folder))
    ranked = top_k_per_group(weekly, ["week"], [F.col("new_cases_week").desc(), F.col("Country").asc()], k)
    return ranked.select("week", F.col("rank").cast("int").alias("rank"), "Country", "new_cases_week")


def weekly_growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week growth of new cases per country."""
    weekly = weekly_new_cases(country_daily_totals(spark, folder))
    # One row per country and week: the window per country is bounded by the weeks covered.
    w = Window.partitionBy("Country").orderBy("week")
    prev_week, prev_cases = F.lag("week").over(w), F.lag("new_cases_week").over(w)
    prev = F.when(prev_week == F.date_sub("week", 7), prev_cases)
    out = weekly.select("Country", "week", "new_cases_week", prev.alias("prev_week_cases"))
    return out.withColumn(
        "growth", F.when(F.col("prev_week_cases") > 0, F.col("new_cases_week") / F.col("prev_week_cases"))
    )


def increment_anomalies(spark: SparkSession, folder: str, days: int = 28, min_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Days whose new cases exceed the mean + 3 sd of the location's previous four weeks."""
    inc = increments(spark, folder).withColumn("_day", day_number("Date"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("_day").rangeBetween(-days, -1)
    stats = inc.select(
        "index",
        *SERIES_KEY,
        "Date",
        "Confirm_today",
        F.count("Confirm_today").over(w).alias("_n"),
        F.avg("Confirm_today").over(w).alias("baseline_mean"),
        F.stddev_pop("Confirm_today").over(w).alias("baseline_sd"),
    )
    hit = (
        F.col("Confirm_today").isNotNull()
        & (F.col("_n") >= min_days)
        & (F.col("Confirm_today") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
        & (F.col("Confirm_today") > 0)
    )
    return stats.where(hit).drop("_n")


def approx_increment_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of daily new cases per country."""
    inc = increments(spark, folder).where(F.col("Confirm_today").isNotNull())
    q = F.percentile_approx("Confirm_today", [0.5, 0.9, 0.99], accuracy)
    agg = inc.groupBy("Country").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("Country", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# --------------------------------------------------------------------------
# Source-file quality checks.


def _locations(wide: DataFrame, label: str) -> DataFrame:
    pos = with_file_position(wide, "_pos")
    return pos.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias(f"n_{label}"), F.min("_pos").alias(f"pos_{label}"))


def measure_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Locations of the two measure files: missing, repeated and out-of-place rows."""
    confirmed, deaths = wide_tables(spark, folder)
    c = _locations(confirmed, "confirmed").withColumnsRenamed({"Province_State": "_pc", "Country_Region": "_cc"})
    d = _locations(deaths, "deaths").withColumnsRenamed({"Province_State": "_pd", "Country_Region": "_cd"})
    on = c["_pc"].eqNullSafe(d["_pd"]) & (c["_cc"] == d["_cd"])
    j = c.join(d, on, "full")
    in_c = F.col("_cc").isNotNull()
    return j.select(
        F.when(in_c, F.col("_pc")).otherwise(F.col("_pd")).alias("Province_State"),
        F.when(in_c, F.col("_cc")).otherwise(F.col("_cd")).alias("Country_Region"),
        F.coalesce("n_confirmed", F.lit(0)).cast("bigint").alias("n_confirmed"),
        F.coalesce("n_deaths", F.lit(0)).cast("bigint").alias("n_deaths"),
        "pos_confirmed",
        "pos_deaths",
        F.coalesce(F.col("pos_confirmed") == F.col("pos_deaths"), F.lit(False)).alias("same_position"),
    )


def _missing(wide: DataFrame, measure: str) -> DataFrame:
    days = day_columns(wide)
    dates = F.transform(labels_array(days), lambda x: parse_short_date(x))
    rows = wide.select(*LOCATION, cells_array(wide, days).alias("_c"))
    holes = F.filter(F.sequence(F.lit(0), F.lit(len(days) - 1)), lambda i: F.get(F.col("_c"), i).isNull())
    per_row = rows.select(*LOCATION, F.size(holes).alias("_n"), F.array_min(F.transform(holes, lambda i: F.get(dates, i))).alias("_first"))
    return per_row.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_n").cast("bigint").alias("n_missing"), F.min("_first").alias("first_missing")
    ).select(F.lit(measure).alias("measure"), *LOCATION, "n_rows", "n_missing", "first_missing")


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Missing daily totals per measure and location, with the first missing day."""
    use_utc(spark)
    confirmed, deaths = wide_tables(spark, folder)
    return _missing(confirmed, "Confirmed").unionByName(_missing(deaths, "Death"))


# --------------------------------------------------------------------------
# Forecast.


def case_forecast(spark: SparkSession, folder: str, horizon: int = 14, half_life: float = 14.0) -> DataFrame:
    """Forecast each country's daily new cases for the next ``horizon`` days.

    A least-squares line is fitted per country to its whole history of new
    cases and extended; a day's weight halves every ``half_life`` days back,
    so the recent trend decides.  The weighted sums fit in one aggregation
    for any number of countries.  Forecasts are clipped at 0.
    """
    totals = country_daily_totals(spark, folder).where(F.col("new_cases").isNotNull()).withColumn("_x", day_number("Date"))
    last = totals.groupBy("Country").agg(F.max("_x").alias("_last"))
    recent = totals.join(last, "Country")
    x = (F.col("_x") - F.col("_last")).cast("double")
    y = F.col("new_cases").cast("double")
    w = F.pow(F.lit(0.5), -x / half_life)
    fit = recent.groupBy("Country", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"),
    )
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") > 1, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw"))
    steps = fit.select("Country", "_last", "slope", "intercept", "n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        "Country",
        F.timestamp_seconds((F.col("_last") + F.col("h")) * 86400).alias("Date"),
        F.col("h").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")).alias("forecast_new_cases"),
        F.col("n").alias("history_days"),
    )
