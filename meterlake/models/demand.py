"""Hourly trip demand forecasting for one month, trained on the preceding months.

Spark aggregates the trips into hourly counts. The model is fitted on those counts, which have at
most 8,784 rows (the hours in a leap year) regardless of the number of trips.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.wallclock import HOUR, from_micros, steps_since
from meterlake.period import Period
from meterlake.sources.scratch import create_local_dataframe

# Days more than this many robust standard deviations off trend (storms, holidays) are not fitted.
OUTLIER_DAY_STDDEVS = 3.5

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_TO_STDDEV = 1.4826


def hourly_demand_forecast(trips: DataFrame, period: Period) -> DataFrame:
    """Forecast the period's last month from its earlier months, alongside the actual trip counts.

    ``baseline_trips`` is a naive benchmark: the historical mean for the same weekday and hour.
    """
    if period.first_month == period.last_month:
        raise ValueError("a forecast needs at least one month to learn from")
    hour = steps_since("pickup_datetime", HOUR, period.start)
    counts = np.zeros((len(period.days), 24), dtype=np.int64)
    for hour_index, count in (
        trips.where(period.covers_pickup()).groupBy(hour).count().collect()
    ):
        counts.flat[hour_index] = count

    split = sum(day.month < period.last_month for day in period.days)
    train = counts[:split]
    horizon = np.arange(split, len(counts))
    baseline = np.array([train[day::7].mean(axis=0) for day in range(7)])[horizon % 7]
    columns = (
        np.arange(train.size, counts.size),
        counts[split:],
        baseline,
        forecast(train, horizon),
    )
    hourly = create_local_dataframe(
        trips.sparkSession,
        zip(*(column.ravel().tolist() for column in columns)),
        "hour_start long, actual_trips long, baseline_trips double, forecast_trips double",
    )
    return hourly.withColumn(
        "hour_start", from_micros(col("hour_start") * HOUR, period.start)
    )


def forecast(train: np.ndarray, forecast_days: np.ndarray) -> np.ndarray:
    """Forecast hourly counts for the given day indices from a (days, 24) matrix of past counts.

    The model is a weekly profile times a linear trend, both fitted with outlier days excluded.
    """
    day = np.arange(len(train))
    is_inlier = _inlier_day_mask(train.sum(axis=1))
    dow_masks = [is_inlier & (day % 7 == dow) for dow in range(7)]
    dow_masks = [
        mask if mask.any() else day % 7 == dow for dow, mask in enumerate(dow_masks)
    ]

    dow_mean = np.array([train[mask].mean(axis=0).sum() for mask in dow_masks])[day % 7]
    trend_mask = is_inlier & (dow_mean > 0)
    growth = _daily_growth(
        day[trend_mask], train.sum(axis=1)[trend_mask] / dow_mean[trend_mask]
    )

    def trend(day_indices: np.ndarray) -> np.ndarray:
        return np.maximum(1 + growth * (day_indices - day.mean()), 0.1)

    profile = np.array(
        [train[mask].sum(axis=0) / trend(day[mask]).sum() for mask in dow_masks]
    )
    residuals = (train - profile[day % 7] * trend(day)[:, None])[is_inlier]
    dispersion = np.sum(residuals**2) / max(train[is_inlier].sum(), 1)
    profile = _denoise_profile(profile, dispersion / (is_inlier.sum() / 7))
    expected = profile[forecast_days % 7] * trend(forecast_days)[:, None]
    # Approximate the Poisson median, which has a lower absolute error than the mean.
    return np.floor(expected + 1 / 3)


def _inlier_day_mask(totals: np.ndarray) -> np.ndarray:
    """Return a mask of the days close to their weekday's trend. At least half always qualify."""
    day = np.arange(len(totals))
    weekly_lags = range(7, len(totals), 7)
    slope = np.median(
        np.concatenate([(totals[lag:] - totals[:-lag]) / lag for lag in weekly_lags])
    )
    detrended = totals - slope * day
    abs_dev = np.abs(
        detrended - np.array([np.median(detrended[i::7]) for i in range(7)])[day % 7]
    )
    robust_stddev = max(
        MAD_TO_STDDEV * np.median(abs_dev), np.sqrt(np.median(totals) + 1)
    )
    return abs_dev <= OUTLIER_DAY_STDDEVS * robust_stddev


def _daily_growth(day: np.ndarray, relative_demand: np.ndarray) -> float:
    """Return the least-squares slope, shrunk toward zero according to its sampling variance."""
    if len(day) < 3:
        return 0.0
    centred = day - day.mean()
    slope = centred @ relative_demand / (centred @ centred)
    variance = np.var(relative_demand - slope * centred, ddof=2) / (centred @ centred)
    return slope**3 / (slope**2 + variance) if slope else 0.0


def _denoise_profile(profile: np.ndarray, variance_per_trip: float) -> np.ndarray:
    """Denoise the weekly profile by truncated SVD, dropping components within sampling noise."""
    # The square root stabilises the variance, so the noise has a known largest singular value.
    noise_threshold = np.sqrt(variance_per_trip) / 2 * np.sqrt(profile.shape).sum()
    u, singular_values, vt = np.linalg.svd(np.sqrt(profile), full_matrices=False)
    singular_values[1:][singular_values[1:] <= noise_threshold] = 0.0
    return np.maximum(u * singular_values @ vt, 0.0) ** 2
