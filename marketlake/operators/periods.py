"""Dated periods: unbroken runs of one value, from observations in time order.

An asset polled every few seconds has most of all observations, so no task orders
all rows of a key. Runs are found within days first, which leaves the changes and one
row per day, and only these are ordered across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changes(rows: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    before = F.lag(value).over(Window.partitionBy(*keys).orderBy(time))
    return rows.withColumn("_before", before).where(~F.col(value).eqNullSafe(F.col("_before"))).drop("_before")


def value_periods(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One row per run (``key``, ``value``, valid_from, valid_to) of observations with one value per key and time.

    ``valid_to`` is the start of the next run, NULL for the last one, so the periods
    of a key neither overlap nor leave gaps. ``value`` must not be NULL; a struct may hold NULLs.
    """
    rows = rows.select(key, time, value)
    in_days = _changes(rows.withColumn("_day", F.to_date(time)), [key, "_day"], time, value)
    starts = _changes(in_days.drop("_day"), [key], time, value)
    following = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    return starts.select(key, value, F.col(time).alias("valid_from"), following.alias("valid_to"))
