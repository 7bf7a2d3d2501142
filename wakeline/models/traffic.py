"""Short-term forecasts of the daily number of ships at each port."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import utc_date
from wakeline.functions.status import is_port_stay
from wakeline.operators.lookup import LookupTable
from wakeline.operators.timeline import filter_timed_rows
from wakeline.session import materialize

# Candidate window lengths for the trailing mean. The full training period is always a candidate too.
_WINDOW_LENGTHS_DAYS = (3, 7, 12)


def count_daily_traffic(history: DataFrame) -> DataFrame:
    """Count distinct ships per port and UTC date. Days without traffic are omitted."""
    stays = filter_timed_rows(history.filter(is_port_stay()))
    return stays.groupBy(
        F.col("current_port").alias("port"), utc_date("event_time").alias("day")
    ).agg(F.count_distinct("imo").alias("n_vessels"))


def forecast_traffic(
    traffic: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Forecast ship counts for each port with traffic from ``first_day`` to ``last_day``, using only that period.

    The model is mean-reverting: traffic returns to the port's trailing mean, but part of the current deviation
    persists because ships tend to stay from one day to the next. For each horizon, the window length and the
    persistence coefficient are selected by backtesting on the second half of the period. The fit pools all ports,
    because a single port has too few observations.
    """
    n_days = (last_day - first_day).days + 1
    series = materialize(_build_daily_series(traffic, first_day, n_days))
    series = series.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead)))
    )

    backtests = series.withColumn(
        "memory", F.explode(F.lit(sorted({*_WINDOW_LENGTHS_DAYS, n_days})))
    ).withColumn("today", F.explode(F.sequence(F.lit(n_days // 2), F.lit(n_days - 1))))
    backtests = backtests.withColumn("level", _trailing_mean(F.col("today")))
    future_deviation = F.get("counts", F.col("today") + F.col("ahead")) - F.col("level")
    deviation = F.when(
        future_deviation.isNotNull(), F.get("counts", F.col("today")) - F.col("level")
    )
    products = {
        "xx": deviation * deviation,
        "xy": deviation * future_deviation,
        "yy": future_deviation * future_deviation,
    }
    # Sum as decimals so that the result does not depend on row order.
    sums = backtests.groupBy("ahead", "memory").agg(
        *(
            F.sum(value.cast("decimal(28, 6)")).cast("double").alias(name)
            for name, value in products.items()
        )
    )
    xx, xy, yy = map(F.col, products)
    persistence = F.least(F.greatest(F.try_divide(xy, xx), F.lit(0.0)), F.lit(1.0))
    squared_error = yy - 2 * persistence * xy + persistence * persistence * xx
    params = F.struct("memory", persistence.alias("left_over"))
    best_params = sums.groupBy("ahead").agg(
        F.min_by(params, F.struct(squared_error, -F.col("memory"))).alias("best")
    )

    with_params = LookupTable(best_params.select("ahead", "best.*"), ["ahead"]).join(
        series
    )
    level = _trailing_mean(F.lit(n_days - 1))
    last_count = F.get("counts", n_days - 1)
    return with_params.select(
        "port",
        F.date_add(F.lit(last_day), F.col("ahead")).alias("day"),
        ((1 - F.col("left_over")) * level + F.col("left_over") * last_count).alias(
            "forecast_vessels"
        ),
    )


def _build_daily_series(traffic: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Build a zero-filled array of daily ``counts`` for each port with traffic in the period."""
    offset = F.datediff("day", F.lit(first_day))
    counts_by_offset = F.map_from_entries(F.collect_list(F.struct(offset, "n_vessels")))
    ports = (
        traffic.filter(offset.between(0, n_days - 1))
        .groupBy("port")
        .agg(counts_by_offset.alias("known"))
    )
    days = F.sequence(F.lit(0), F.lit(n_days - 1))
    counts = F.transform(
        days, lambda day: F.coalesce(F.try_element_at("known", day), F.lit(0))
    )
    return ports.select("port", counts.alias("counts"))


def _trailing_mean(day_index: Column) -> Column:
    """Return the mean count over the last ``memory`` days, up to and including ``day_index``."""
    length = F.least(F.col("memory"), day_index + 1)
    recent_counts = F.slice("counts", day_index + 2 - length, length)
    return (
        F.aggregate(
            recent_counts, F.lit(0).cast("long"), lambda total, count: total + count
        )
        / length
    )
