"""Daily passenger forecast per destination country."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxledger.analytics.demand import YEAR_IN_DAYS
from paxledger.functions.times import DateRange
from paxledger.sources.scratch import MaterializedResult

_DAY = "local_arrival_date"
_COUNTRY = "destination_country"
_CELL_KEYS = [_COUNTRY, "month", "weekday"]
# Three-month buckets at each of the three possible offsets. Combined, they give every month its
# own seasonal level, smoothed across adjacent months.
_QUARTERS = ("quarter_0", "quarter_1", "quarter_2")
# Grouping keys of the multiplicative factors, fitted in this order after the country level.
_FACTORS = (
    ["weekday"],
    *([quarter] for quarter in _QUARTERS),
    *([_COUNTRY, quarter] for quarter in _QUARTERS),
    [_COUNTRY, "weekday"],
)
# A day gets full weight if its trailing four-week volume is at least 25% of the typical volume.
_ACTIVITY_DAYS = 28
_FULL_ACTIVITY_SHARE = 0.25
# Prior strength: the yearly passenger count at which observed growth gets 50% weight.
_GROWTH_PRIOR_PASSENGERS = 1000


def forecast_daily_passengers(daily_df: DataFrame, horizon: DateRange) -> DataFrame:
    """Forecast ``daily_counts`` over ``horizon`` for every country with passenger history.

    The model multiplies a yearly growth trend, a country level and one factor per entry of
    ``_FACTORS``. Each factor is the ratio of observed passengers to the current fit, shrunk towards
    1 according to how much of the variance between its groups is explained by noise.

    Training uses only dates before ``horizon``; later counts only populate ``actual_passengers``.
    All passengers are included, but days are weighted by airline activity, so an outlier date
    centuries in the past does not add centuries of zero-traffic days. Cost scales with the number
    of active days and countries, not with the number of bookings.
    """
    counts = MaterializedResult(daily_df.filter(F.col(_DAY) <= horizon.end)).rows
    history = counts.filter(F.col(_DAY) < horizon.start)
    calendar = MaterializedResult(
        _get_active_days(history).filter(F.col(_DAY) < horizon.start)
    ).rows
    years_ahead = F.datediff(_DAY, F.lit(horizon.start)) / YEAR_IN_DAYS
    trend = years_ahead * math.log(_estimate_yearly_growth(calendar, years_ahead))

    cells = _build_seasonal_cells(history, calendar, trend)
    dispersion = _estimate_dispersion(history)
    for keys in _FACTORS:
        cells = _fit_factor(cells, keys, dispersion)
    rates = _fit_country_level(cells).select(*_CELL_KEYS, "rate")
    return (
        history.select(_COUNTRY)
        .distinct()
        .withColumn(_DAY, F.explode(horizon.days()))
        .withColumns(_calendar_features())
        .join(rates, _CELL_KEYS)
        .join(counts, [_COUNTRY, _DAY], "left")
        .select(
            _COUNTRY,
            _DAY,
            F.coalesce("passengers", F.lit(0)).alias("actual_passengers"),
            (F.col("rate") * F.exp(trend)).alias("forecast_passengers"),
        )
    )


def _calendar_features() -> dict[str, Column]:
    return {"month": F.month(_DAY), "weekday": F.weekday(_DAY)}


def _get_active_days(history: DataFrame) -> DataFrame:
    """Return ``passengers`` and a 0-1 ``activity`` weight for days with or soon after traffic."""
    passengers = F.col("passengers")
    volume = F.col("volume")
    days = (
        history.groupBy(_DAY)
        .agg(F.sum(passengers).alias("passengers"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(_ACTIVITY_DAYS - 1))))
        .groupBy(F.date_add(_DAY, "later").alias(_DAY))
        .agg(
            F.sum(passengers).alias("volume"),
            F.sum(F.when(F.col("later") == 0, passengers).otherwise(0)).alias(
                "passengers"
            ),
        )
    )
    typical = days.agg(
        F.sum(volume * passengers.cast("double")) / F.sum(passengers)
    ).scalar()
    return days.withColumn(
        "activity", F.least(volume / typical / _FULL_ACTIVITY_SHARE, F.lit(1.0))
    )


def _estimate_yearly_growth(calendar: DataFrame, years_ahead: Column) -> float:
    """Return the latest smoothed year-over-year passenger ratio, for days active in both years."""
    lagged = calendar.select(F.date_add(_DAY, YEAR_IN_DAYS), "passengers", "activity")
    pairs = calendar.filter(years_ahead >= -1).join(
        lagged.toDF(_DAY, "before", "then"), _DAY
    )
    totals = (
        F.sum(F.col("activity") * F.col("then") * F.col(c))
        for c in ("passengers", "before")
    )
    current, previous = (
        (total or 0) + _GROWTH_PRIOR_PASSENGERS for total in pairs.agg(*totals).first()
    )
    return current / previous


def _build_seasonal_cells(
    history: DataFrame, calendar: DataFrame, trend: Column
) -> DataFrame:
    """Build the 84 month-by-weekday cells for each country.

    Each cell has observed passengers (``seen``), ``exposure`` and an initial ``rate``. Detrending
    only ever scales passengers or exposure down, so no distant day can dominate.
    """
    features = [column.alias(name) for name, column in _calendar_features().items()]
    observed = F.sum(F.col("passengers") * F.exp(F.least(-trend, F.lit(0.0)))).alias(
        "seen"
    )
    exposure = F.sum(F.col("activity") * F.exp(F.least(trend, F.lit(0.0)))).alias(
        "exposure"
    )
    quarters = {
        name: F.floor((F.col("month") + n) % 12 / 3) for n, name in enumerate(_QUARTERS)
    }
    return _fit_country_level(
        history.select(_COUNTRY)
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(history.groupBy(_COUNTRY, *features).agg(observed), _CELL_KEYS, "left")
        .join(calendar.groupBy(*features).agg(exposure), ["month", "weekday"], "left")
        .fillna(0.0, ["seen", "exposure"])
        .withColumns({**quarters, "rate": F.lit(1.0)})
    )


def _estimate_dispersion(history: DataFrame) -> float:
    """Estimate overdispersion relative to Poisson counts, since passengers travel in groups."""
    totals = history.groupBy(_DAY).agg(F.sum("passengers").alias("passengers"))
    previous_week = totals.select(
        F.date_add(_DAY, 7).alias(_DAY), F.col("passengers").alias("before")
    )
    current = F.col("passengers")
    previous = F.col("before")
    ratio = F.sum(F.pow(current - previous, 2)) / F.sum(current + previous)
    return max(totals.join(previous_week, _DAY).agg(ratio).first()[0] or 1.0, 1.0)


def _expected_passengers() -> Column:
    return F.col("rate") * F.col("exposure")


def _fit_country_level(cells: DataFrame) -> DataFrame:
    window = Window.partitionBy(_COUNTRY)
    ratio = F.try_divide(
        F.sum("seen").over(window), F.sum(_expected_passengers()).over(window)
    )
    return cells.withColumn("rate", F.col("rate") * F.coalesce(ratio, F.lit(0.0)))


def _fit_factor(cells: DataFrame, keys: Sequence[str], dispersion: float) -> DataFrame:
    """Scale each group's rate by its observed-to-expected ratio, with empirical Bayes shrinkage.

    The windows hold at most 84 rows per country.
    """
    group_window = Window.partitionBy(*keys)
    global_window = Window.partitionBy()
    grouped = cells.withColumns(
        {
            "surprise": F.sum(F.col("seen") - _expected_passengers()).over(
                group_window
            ),
            "foreseen": F.sum(_expected_passengers()).over(group_window),
        }
    )
    residual = F.col("surprise")
    expected = F.col("foreseen")
    excess_variance = F.sum(residual * residual - dispersion * expected).over(
        global_window
    )
    prior_variance = F.try_divide(
        excess_variance, F.sum(expected * expected).over(global_window)
    )
    prior_variance = F.greatest(prior_variance, F.lit(0.0))
    factor = 1 + prior_variance * residual / (prior_variance * expected + dispersion)
    return grouped.withColumn("rate", F.col("rate") * factor)
