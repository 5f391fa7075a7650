"""Trip price models that account for outliers and changes in the trip mix."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    when,
)

from meterlake.functions.numeric import (
    clamp,
    weighted_stddev,
    finite_or_null,
    is_finite,
)
from meterlake.functions.trips import (
    duration_minutes,
    is_plausible_ride,
    pickup_hour,
    weekday,
)
from meterlake.models.effects import fit_effects
from meterlake.models.huber import fit_huber, linear_prediction
from meterlake.operators.ordered import value_counts, weighted_mean
from meterlake.period import Period
from meterlake.sources.scratch import cached, create_local_dataframe, materialize

METERED_FEATURES = ("trip_distance", "minutes")

# Each (rate code, payment type) pair has its own linear fit; unlisted codes share one category.
RATE_CODES = (1, 2, 3, 4, 5)
PAYMENT_TYPES = (0, 1, 2, 3, 4)
NUM_TARIFFS = (len(RATE_CODES) + 1) * (len(PAYMENT_TYPES) + 1)
MIN_TARIFF_TRIPS = 30

# Predictions target the median amount, so residuals beyond this many dollars count as outliers.
PREDICTION_THRESHOLD = 2.0
SURCHARGE_PENALTY = 20.0

PREDICTION_INPUTS = (
    "trip_distance",
    "ratecodeid",
    "payment_type",
    "pulocationid",
    "dolocationid",
)


def clipped_monthly_avg_amount(trips: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Compute each month's mean finite amount after sigma clipping until no outliers remain.

    An outlier is more than ``deviations`` population standard deviations from the mean of the
    remaining amounts. The trips are scanned once; clipping iterates over their value counts.
    """
    amounts = trips.select(
        "month", finite_or_null("total_amount").alias("value")
    ).dropna()
    counts = materialize(value_counts(amounts, ["month"]))
    bounds = dict.fromkeys(range(1, 13), (-math.inf, math.inf))
    count_history, results = {}, []
    while bounds:
        monthly_stats = _summarise_inlier_amounts(counts, bounds)
        bounds = {}
        for stats, stddev in monthly_stats:
            history = count_history.setdefault(stats.month, [])
            history.append(stats.n)
            # The epsilon stops rounding error from excluding an amount exactly on the boundary.
            half_radius = stddev / 2 * deviations * (1 + 1e-12)
            low, high = (
                2 * (stats.mean / 2 + offset) for offset in (-half_radius, half_radius)
            )
            new_bounds = max(stats.least, low), min(stats.greatest, high)
            if stddev and new_bounds != (stats.least, stats.greatest):
                bounds[stats.month] = new_bounds
            else:
                num_rounds = len(history) - 1
                results.append(
                    (stats.month, history[0], stats.n, num_rounds, stats.mean, stddev)
                )
    schema = "month int, n long, kept long, rounds int, clipped_avg double, clipped_stddev double"
    return create_local_dataframe(trips.sparkSession, sorted(results), schema)


def robust_amount_fit(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Estimate monthly prices per trip, mile and minute by Huber regression on plausible rides.

    The prices are null where distance, minutes and the intercept are linearly dependent.
    """
    fits = fit_huber(_prepare_rides(trips, col("month")), METERED_FEATURES, threshold)
    rows = [
        (
            month,
            fit.rows,
            *(fit.coefficients.tolist() if fit.is_determined else [None] * 3),
        )
        for month, fit in sorted(fits.items())
    ]
    schema = (
        "month int, trips long, intercept double, per_mile double, per_minute double"
    )
    return create_local_dataframe(trips.sparkSession, rows, schema)


def mix_adjusted_monthly_amount(trips: DataFrame) -> DataFrame:
    """Compute monthly mean amounts, controlling for the mix of zones and pickup hours."""
    factors = {
        "month": col("month"),
        "hour": pickup_hour(),
        "origin": col("pulocationid"),
        "destination": col("dolocationid"),
    }
    model = fit_effects(
        trips.where(is_finite("total_amount")), col("total_amount"), factors
    )
    months = model.levels.where(col("factor") == "month")
    row_count, effect = col("rows"), col("effect")
    mean_effect = months.agg(F.sum(row_count * effect) / F.sum(row_count)).first()[0]
    return months.select(
        col("level").cast("int").alias("month"),
        row_count.alias("trips"),
        (col("total") / row_count).alias("avg_total_amount"),
        (effect - lit(mean_effect) + model.mean).alias("adjusted_avg"),
    )


def amount_prediction(trips: DataFrame, period: Period) -> DataFrame:
    """Predict amounts for plausible rides in the period's last month, trained on earlier months."""
    in_earlier_months = replace(
        period, last_month=period.last_month - 1
    ).covers_pickup()
    in_last_month = replace(period, first_month=period.last_month).covers_pickup()
    return predict_amounts(trips.where(in_earlier_months), trips.where(in_last_month))


def predict_amounts(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on the plausible rides in ``train_df`` and predict amounts for those in ``test_df``.

    The model is a robust regression on distance and minutes per rate code and payment type (only
    card payments record a tip), plus zone and hour effects that capture tolls and surcharges.
    Rare or unseen tariffs fall back to the coefficients of the most common tariff.
    """
    tariff = _category_index("ratecodeid", RATE_CODES) * (len(PAYMENT_TYPES) + 1)
    tariff += _category_index("payment_type", PAYMENT_TYPES)
    hour = pickup_hour() + when(weekday() > 5, 24).otherwise(0)
    train, test = (
        _prepare_rides(trips, tariff).withColumn("slot", hour)
        for trips in (train_df, test_df)
    )
    factors = {
        "origin": col("pulocationid"),
        "destination": col("dolocationid"),
        "hour": col("slot"),
    }
    with cached(
        train.select("group", "target", *METERED_FEATURES, *factors.values())
    ) as rides:
        metered = _metered_price(rides)
        residual = clamp(
            col("target") - metered, -2 * PREDICTION_THRESHOLD, 2 * PREDICTION_THRESHOLD
        )
        surcharge_model = fit_effects(rides, residual, factors, SURCHARGE_PENALTY)
    prediction = greatest(finite_or_null(metered + col("surcharge")), lit(0.0))
    return surcharge_model.predict(test, "surcharge").select(
        *test_df.columns, prediction.alias("predicted_amount")
    )


def _metered_price(rides: DataFrame) -> Column:
    """Fit a Huber regression per tariff on ``rides`` and return the predicted price expression."""
    fits = fit_huber(rides, METERED_FEATURES, PREDICTION_THRESHOLD, tolerance=0.02)
    fallback = max(fits.values(), key=lambda fit: fit.rows, default=None)
    coefs = dict.fromkeys(
        range(NUM_TARIFFS), fallback.coefficients if fallback else np.zeros(3)
    )
    for group, fit in fits.items():
        if fit.rows >= MIN_TARIFF_TRIPS and fit.is_determined:
            coefs[group] = fit.coefficients
    return linear_prediction(coefs, METERED_FEATURES)


def _prepare_rides(trips: DataFrame, group: Column) -> DataFrame:
    columns = {
        "group": group,
        "target": col("total_amount"),
        "minutes": duration_minutes(),
    }
    return trips.where(is_plausible_ride()).withColumns(columns)


def _category_index(name: str, codes: tuple[int, ...]) -> Column:
    """Return the 1-based index of the column's value in ``codes``, or 0 if null or not listed."""
    index = array_position(
        lit([float(code) for code in codes]), col(name).cast("double")
    )
    return coalesce(index, lit(0)).cast("int")


def _summarise_inlier_amounts(
    counts: DataFrame, bounds: Mapping[int, tuple[float, float]]
) -> list[tuple[Row, float]]:
    """Return summary statistics and the standard deviation of each month's in-bounds amounts."""
    value, count = col("value"), col("count")
    lower, upper = (
        _lookup_by_month({m: pair[i] for m, pair in bounds.items()}) for i in (0, 1)
    )
    inliers = counts.where(value.between(lower, upper)).groupBy("month")
    summaries = inliers.agg(
        F.sum(count).alias("n"),
        weighted_mean().alias("mean"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    ).collect()
    mean = _lookup_by_month({row.month: row.mean for row in summaries})
    stddevs = dict(
        inliers.agg(weighted_stddev(value, mean, count, F.sum(count))).collect()
    )
    return [
        (row, stddevs[row.month] if row.least < row.greatest else 0.0)
        for row in summaries
    ]


def _lookup_by_month(values: Mapping[int, float]) -> Column:
    """Look up the value for each row's month, returning null if there is none."""
    by_month = lit([values.get(month) for month in range(1, 13)]).cast("array<double>")
    return element_at(by_month, col("month"))
