"""Party size imputation for trips whose passenger count is missing or zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, when

from meterlake.functions.numeric import clamp
from meterlake.functions.trips import pickup_hour, weekday
from meterlake.models.effects import fit_effects

SMALLEST_PARTY, LARGEST_PARTY = 1.0, 9.0

# Trips on every fifth day of the month are held out for evaluation.
HOLDOUT_EVERY_DAYS = 5

# Ridge penalty: the effect of a zone with this many trips is shrunk by half.
PENALTY = 20.0


def passenger_count_imputation(trips: DataFrame) -> DataFrame:
    """Add ``expected_passengers``, predicted from pickup zone, hour, weekday and vendor.

    ``role`` is 'unknown' if the count is missing or out of range, 'test' on holdout days and
    'train' otherwise. The model is fitted on the 'train' rows only.
    """
    count = col("passenger_count")
    is_holdout = dayofmonth("pickup_datetime") % HOLDOUT_EVERY_DAYS == 0
    split = when(is_holdout, "test").otherwise("train")
    role = when(count.between(SMALLEST_PARTY, LARGEST_PARTY), split).otherwise(
        "unknown"
    )
    factors = {
        "zone": col("pulocationid"),
        "hour": pickup_hour(),
        "weekday": weekday(),
        "vendor": col("vendorid"),
    }
    with_roles = trips.withColumn("role", role)
    model = fit_effects(
        with_roles.where(col("role") == "train"), count, factors, PENALTY
    )
    clamped = clamp("expected_passengers", SMALLEST_PARTY, LARGEST_PARTY)
    predictions = model.predict(with_roles, "expected_passengers")
    return predictions.withColumn("expected_passengers", clamped)
