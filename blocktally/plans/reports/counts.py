"""Delivery counts per builder, for one trailing window or for every report day."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    TimeGrid,
    TimeWindow,
    timestamp_literal,
    report_end_on,
)
from blocktally.operators.counting import count_by_builder, with_report_end
from blocktally.operators.fence import fence
from blocktally.rules import LOOKBACK, REPORT_HOUR


def filter_lookback_window(
    deliveries: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Filter deliveries to the `lookback` ending at `as_of` (default now), bounds inclusive."""
    return deliveries.filter(TimeWindow.ending(as_of, lookback).holds("inserted_at"))


def window_counts(
    deliveries: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return (builder_pubkey, blocks, n_rows) for one trailing window."""
    return fence(count_by_builder(filter_lookback_window(deliveries, as_of, lookback)))


def daily_counts(
    deliveries: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    latest_only: bool = False,
    hour: int = REPORT_HOUR,
) -> DataFrame:
    """Return (report_end, builder_pubkey, blocks, n_rows) for every report day with deliveries.

    A report day is the 24 hours ending at `hour` UTC, bounds inclusive, and is identified by its
    end date. `latest_only` keeps just the last day in the range that has deliveries. The date
    range is pushed down as filters on `inserted_at`, so other days are not read.
    """
    report_grid = TimeGrid(DAY, hour * HOUR)
    in_date_range = F.lit(True)
    if last_day:
        last_end = timestamp_literal(report_end_on(last_day, hour))
        deliveries = deliveries.filter(F.col("inserted_at") <= last_end)
        in_date_range &= F.col("report_end") <= last_end
    if latest_only and (latest_day := _get_latest_report_date(deliveries, report_grid)):
        first_day = max(first_day or date.min, min(latest_day, last_day or date.max))
    if first_day:
        first_end = report_end_on(first_day, hour)
        deliveries = deliveries.filter(
            F.col("inserted_at") >= timestamp_literal(first_end - DAY)
        )
        in_date_range &= F.col("report_end") >= timestamp_literal(first_end)
    return fence(
        count_by_builder(
            with_report_end(deliveries, report_grid).filter(in_date_range),
            ["report_end"],
        )
    )


def _get_latest_report_date(
    deliveries: DataFrame, report_grid: TimeGrid
) -> date | None:
    (latest_tick,) = deliveries.agg(F.max(report_grid.floor("inserted_at"))).first()
    return None if latest_tick is None else EPOCH.date() + (latest_tick + 1) * DAY
