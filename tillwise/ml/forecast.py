"""Hourly restaurant demand forecasts per store, for capacity planning."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    datediff,
    explode,
    hour,
    isnotnull,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from tillwise.functions.clock import to_calendar_date
from tillwise.functions.ratios import ratio
from tillwise.sources.workspace import materialize

_FORECAST_GRAIN = ["store_id", "date", "hour_of_day"]


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per store, date and hour."""
    valid_orders = orders.filter(isnotnull("store_id") & isnotnull("ts"))
    return valid_orders.groupBy(
        "store_id",
        to_calendar_date("ts").alias("date"),
        hour("ts").alias("hour_of_day"),
    ).agg(count_distinct("order_id").alias("orders"))


def forecast_demand(
    orders: DataFrame,
    start_date: dt.date,
    horizon_days: int = 7,
    half_life_days: int = 21,
) -> DataFrame:
    """Return predicted and actual hourly orders per store for ``horizon_days`` from ``start_date``.

    Predictions use only earlier orders. Hourly data for a single store is too sparse to model, so
    the forecast is the chain-wide mean for that weekday and hour, multiplied by the store's share of
    orders. Both factors use exponential decay weights with a half-life of ``half_life_days``.
    """
    hourly_counts = materialize(hourly_orders(orders), "hourly-orders")
    history = hourly_counts.filter(col("date") < start_date).withColumns(
        {
            "weight": _recency_weight(start_date, half_life_days),
            "weekday": weekday("date"),
        }
    )
    forecast_dates = sequence(
        lit(start_date), lit(start_date + dt.timedelta(days=horizon_days - 1))
    )
    return (
        _store_shares(history)
        .withColumn("date", explode(forecast_dates))
        .withColumn("weekday", weekday("date"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(_chain_profile(history), ["weekday", "hour_of_day"], "left")
        .join(hourly_counts.filter(col("date") >= start_date), _FORECAST_GRAIN, "left")
        .select(
            *_FORECAST_GRAIN,
            zeroifnull("orders").alias("actual_orders"),
            zeroifnull(col("share") * col("chain_orders")).alias("predicted_orders"),
        )
    )


def _recency_weight(start_date: dt.date, half_life_days: int) -> Column:
    """Return the exponential decay weight as an integer, so sums do not depend on row order."""
    return ceil(4096 * F.pow(0.5, datediff(lit(start_date), "date") / half_life_days))


def _weighted_orders() -> Column:
    return F.sum(col("orders") * col("weight"))


def _chain_profile(history: DataFrame) -> DataFrame:
    """Return chain-wide weighted mean orders per weekday and hour, over trading days only."""
    trading_days = history.select("date", "weekday", "weight").distinct()
    weekday_weights = trading_days.groupBy("weekday").agg(F.sum("weight").alias("days"))
    demand = history.groupBy("weekday", "hour_of_day").agg(
        _weighted_orders().alias("demand")
    )
    return demand.join(weekday_weights, "weekday").select(
        "weekday", "hour_of_day", ratio("demand", "days").alias("chain_orders")
    )


def _store_shares(history: DataFrame) -> DataFrame:
    """Return each store's ``share`` of the chain's weighted orders."""
    chain_demand = history.agg(_weighted_orders()).scalar()
    store_demand = history.groupBy("store_id").agg(_weighted_orders().alias("demand"))
    return store_demand.select("store_id", ratio("demand", chain_demand).alias("share"))
