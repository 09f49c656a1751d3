"""Landing raw CSV files as the parquet tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.csv_records import read_large_csv
from tessera.sources.tables import table_path

# Columns that are not text; in the wide files every other column is a day.
TYPED = {
    "movies": {},
    "ratings": {},
    "purchases": {"item_id": "bigint", "price": "double"},
    "confirmed_wide": {"Lat": "double", "Long": "double"},
    "deaths_wide": {"Lat": "double", "Long": "double"},
}
_WIDE_TEXT = ("Province_State", "Country_Region")


def typed_columns(raw: DataFrame, table: str) -> DataFrame:
    """The raw text columns with the table's types; an unreadable number is NULL."""
    kinds = dict(TYPED[table])
    if table.endswith("_wide"):
        kinds = {c: "bigint" for c in raw.columns if c not in _WIDE_TEXT} | kinds
    # As SQL text: a wide file has hundreds of columns, and each Column call
    # costs a round trip.
    quoted = {c: "`" + c.replace("`", "``") + "`" for c in raw.columns}
    return raw.selectExpr(*[f"TRY_CAST({quoted[c]} AS {kinds[c]}) AS {quoted[c]}" if c in kinds else quoted[c] for c in raw.columns])


def land_csv(spark: SparkSession, files: str, folder: str) -> list[str]:
    """Turn ``<files>/<table>.csv`` (files or folders) into parquet tables.

    Rows keep the order of the files, which the series index depends on.
    Existing tables in ``folder`` are replaced.  Returns the table names.
    """
    for table in TYPED:
        ordered = read_large_csv(spark, f"{files.rstrip('/')}/{table}.csv", in_order=True).drop("_file", "_line")
        typed_columns(ordered, table).write.mode("overwrite").parquet(table_path(folder, table))
    return list(TYPED)
