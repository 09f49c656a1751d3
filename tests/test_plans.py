"""The physical plans have the shape that keeps the jobs scalable."""

import os

from tessera.plans import purchases, ratings, series
from tessera.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_titles_use_top_k_and_prune_columns(spark, data_root):
    df = ratings.most_rated_titles(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().toString()
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<movieId:string,rating:string,timestamp:string>" in plan(df) or "userId" not in text.split("FileScan")[1].split("]")[0]
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_cleaning_is_one_projection(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "purchases")
    df = purchases.clean_log(raw)
    text = plan(df)
    assert "Exchange" not in text
    assert "EvalPython" not in text


def test_series_windows_are_partitioned_by_location(spark, data_root):
    df = series.all_daily_increments(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().toString()
    assert "hashpartitioning(Province_and_State" in text
    assert "EvalPython" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    df = ratings.top_movies_per_genre(spark, os.path.join(data_root, "sf0.01"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().toString()


def test_no_job_funnels_rows_into_one_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    jobs = [
        ratings.title_rating_summary,
        ratings.user_rating_profile,
        ratings.rating_sessions,
        ratings.ratings_late_arrivals,
        ratings.movie_monthly_running_counts,
        ratings.genre_rating_summary,
        purchases.buyer_sessions,
        purchases.daily_revenue_by_country,
        purchases.distinct_clean_purchases,
        purchases.items_bought_together,
        purchases.price_outliers,
        series.all_daily_increments,
        series.seven_day_average,
        series.increment_anomalies,
        series.weekly_growth_rate,
    ]
    for job in jobs:
        lines = job(spark, folder)._jdf.queryExecution().executedPlan().toString().split("\n")
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                # Only a global count's partial results may meet in one partition.
                assert i + 1 < len(lines) and "partial_" in lines[i + 1], (job.__name__, line)


def test_distinct_ratings_are_counted_after_the_shuffle(spark, data_root):
    text = plan(ratings.distinct_ratings(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Exchange") == 1 and text.rindex("HashAggregate") < text.index("Exchange")
