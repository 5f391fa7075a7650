"""Test model fits against optimality conditions or brute force, and predictions on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, expr, when

from meterlake import ANALYSIS_PERIOD
from meterlake.models import (
    anomalies,
    demand,
    effects,
    party_size,
    prices,
    queries,
    segments,
)
from meterlake.models.convergence import Progress, StalledFitError
from meterlake.models.huber import HuberFit
from meterlake.sources import feed
from meterlake.sources.scratch import create_local_dataframe
from tests.builders import processed
from tests.compare import assert_same_rows, select

RIDES_SQL = """
    SELECT *, duration_seconds / 60 AS minutes FROM period_trips
    WHERE isfinite(total_amount) AND total_amount > 0 AND trip_distance > 0
        AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180
"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_rides(spark, by_month):
    """Build a trips DataFrame from (distance, minutes, amount) tuples keyed by month."""
    rows = [
        (pd.Timestamp(2023, month, 5), *ride)
        for month in by_month
        for ride in by_month[month]
    ]
    return processed(
        spark,
        [(str(pickup), amount) for pickup, _, _, amount in rows],
        trip_distance=[float(row[1]) for row in rows],
        tpep_dropoff_datetime=[row[0] + pd.Timedelta(minutes=row[2]) for row in rows],
    )


def assert_minimises_huber_loss(fit, distance, minutes, amount):
    """Assert the gradient is near zero, which implies a minimum because Huber loss is convex."""
    design_matrix = np.column_stack([np.ones(len(amount)), distance, minutes])
    residual = amount - design_matrix @ [fit.intercept, fit.per_mile, fit.per_minute]
    assert fit.trips == len(amount)
    assert np.abs(np.clip(residual, -5, 5) @ design_matrix).max() <= 1e-6 * len(amount)


def test_clipping_iterates_until_no_outliers_remain(spark):
    amounts = {
        1: [1.0, 3.0] * 50 + [10.0 ** (25 * n) for n in range(1, 13)],
        2: [0.1] * 30,
        3: [0.1] * 16 + [0.7],
        4: [float("nan"), None],
    }
    trips_df = processed(
        spark, [(f"2023-0{m}-05", a) for m in amounts for a in amounts[m]]
    )
    heavy_tailed, constant, at_threshold = prices.clipped_monthly_avg_amount(
        trips_df
    ).collect()
    assert tuple(heavy_tailed) == (1, 112, 100, 12, 2.0, 1.0)
    assert tuple(constant) == (2, 30, 30, 0, pytest.approx(0.1), 0.0)
    assert at_threshold.kept == 17


@pytest.mark.parametrize("wild", [[1.7e308] * 2, [-1.7e308] * 2, [1.7e308, -1.7e308]])
def test_clipping_removes_amounts_whose_sum_overflows(spark, wild):
    df = processed(
        spark, [("2023-01-05", amount) for amount in [10.0, 20.0] * 500 + wild]
    )
    assert prices.clipped_monthly_avg_amount(df).collect() == [
        (1, 1_002, 1_000, 1, 15.0, 5.0)
    ]


def test_robust_fit_minimises_huber_loss(spark, data_dir):
    rides_by_month = dict(list(select(data_dir, RIDES_SQL).groupby("month")))
    fits = queries.robust_amount_fit(spark, data_dir).collect()
    assert [fit.month for fit in fits] == list(rides_by_month)
    for fit, rides in zip(fits, rides_by_month.values()):
        assert_minimises_huber_loss(
            fit, rides.trip_distance, rides.minutes, rides.total_amount
        )


def test_robust_fit_handles_outliers_small_samples_and_collinearity(spark):
    rng = np.random.default_rng(3)
    by_month = {
        1: [(d, m, 3 + 2 * d + m / 2) for d in (1, 2, 5) for m in (4, 9, 30)]
        + [(2, 9, 1e300)],
        2: [
            (d, m, rng.uniform(1, 1e5))
            for d, m in rng.integers(1, 99, (12, 2)).tolist()
        ],
        3: [(1, 5, 10), (2, 5, 9_000), (2, 7, 20)],
        4: [(n / 10, 2 + 3 * n, 10 + n) for n in range(1, 9)],
        5: [(0.1, n, 10 + n) for n in range(1, 9)],
    }
    fits = prices.robust_amount_fit(make_rides(spark, by_month)).collect()
    for fit in fits[:3]:
        assert_minimises_huber_loss(fit, *np.array(by_month[fit.month]).T)
    assert [tuple(fit) for fit in fits[3:]] == [
        (month, 8, None, None, None) for month in (4, 5)
    ]


def test_robust_fit_terminates_at_floating_point_precision_limit(spark):
    extreme_rides = [
        (d, m, 1e30 * (3 + 2 * d + m / 7)) for d in (1, 2, 5) for m in (4, 9, 30)
    ]
    (fit,) = prices.robust_amount_fit(make_rides(spark, {1: extreme_rides})).collect()
    assert fit[2:] == pytest.approx((3e30, 2e30, 1e30 / 7))


def test_progress_does_not_stall_while_loss_improves():
    progress = Progress(patience=3)
    assert not any(progress.has_stalled(-(step // 3)) for step in range(30_000))
    assert progress.has_stalled(float("nan"))


def test_stalled_robust_fit_raises():
    fit = HuberFit(
        rows=9, is_determined=True, coefficients=np.zeros(1), step=np.zeros(1)
    )
    with pytest.raises(StalledFitError):
        for _ in range(100):
            fit.advance(
                Row(loss=5.0, pull=[1.0], inner=[1.0], outer=[0.0]), tolerance=1e-8
            )


def test_stalled_effects_fit_raises(spark, monkeypatch):
    monkeypatch.setattr(effects, "Progress", lambda patience: Progress(2, lowest=0.0))
    rows = [(n // 2, (n + 1) // 2, float(n * n % 7)) for n in range(24)]
    df = create_local_dataframe(spark, rows, "a int, b int, y double")
    with pytest.raises(StalledFitError):
        effects.fit_effects(df, col("y"), {"a": col("a"), "b": col("b")})


def test_mix_adjustment_matches_dense_least_squares(spark, data_dir):
    trips = select(data_dir, "FROM period_trips WHERE isfinite(total_amount)")
    factors = trips[["month", "pickup_hour", "pulocationid", "dolocationid"]].astype(
        str
    )
    dummies = pd.get_dummies(factors, dtype=float).to_numpy()
    coefs = np.linalg.lstsq(dummies.T @ dummies, dummies.T @ trips.total_amount, 1e-10)[
        0
    ]
    months = trips.groupby("month").total_amount
    month_coefs = coefs[: months.ngroups]
    expected = (
        trips.total_amount.mean()
        + month_coefs
        - np.average(month_coefs, weights=months.size())
    )

    actual = to_pandas(
        queries.mix_adjusted_monthly_amount(spark, data_dir).orderBy("month")
    )

    assert list(actual.trips) == list(months.size())
    np.testing.assert_allclose(actual.avg_total_amount, months.mean(), rtol=1e-9)
    np.testing.assert_allclose(
        actual.adjusted_avg, expected, atol=1e-8 * np.abs(expected).max()
    )


@pytest.mark.parametrize("penalty", [0.0, 2.0])
def test_in_memory_and_distributed_effects_solvers_agree(spark, monkeypatch, penalty):
    rows = [(1, 1, 4.0), (1, 1, 6.0), (1, None, 9.0), (None, None, 2.0), (None, 1, 1.0)]
    df = create_local_dataframe(spark, rows, "a int, b int, y double")

    def fit_and_predict():
        model = effects.fit_effects(
            df, col("y"), {"a": col("a"), "b": col("b")}, penalty
        )
        return model.predict(df, "estimate")

    in_memory_df = fit_and_predict()
    monkeypatch.setattr(effects, "ENTRIES_SOLVED_IN_MEMORY", 0)
    assert_same_rows(fit_and_predict(), in_memory_df)


def test_distributed_effects_solver_handles_many_iterations(spark, monkeypatch):
    # Each level co-occurs only with its neighbours, so effects propagate one level per iteration.
    rows = [(n // 2, (n + 1) // 2, float(n * n % 7)) for n in range(24)]
    df = create_local_dataframe(spark, rows, "a int, b int, y double")
    monkeypatch.setattr(effects, "ENTRIES_SOLVED_IN_MEMORY", 0)
    model = effects.fit_effects(df, col("y"), {"a": col("a"), "b": col("b")})
    for row in model.predict(df, "estimate").collect():
        assert row.estimate == pytest.approx(row.y, abs=1e-7)


def test_amount_prediction_outperforms_median_baseline(spark, sample_dir):
    rides = select(sample_dir, RIDES_SQL)
    scored = to_pandas(queries.amount_prediction(spark, sample_dir))
    baseline_error = (
        scored.total_amount - rides.total_amount[rides.month < 5].median()
    ).abs()
    assert sorted(scored.total_amount) == sorted(rides.total_amount[rides.month == 5])
    assert (
        scored.total_amount - scored.predicted_amount
    ).abs().mean() <= 0.4 * baseline_error.mean()


def test_predictions_are_finite_and_have_no_target_leakage(spark, odd_dir):
    trips_df = feed.trips(spark, odd_dir, keep=prices.PREDICTION_INPUTS)
    doubled_amount = col("total_amount") * when(col("month") == 5, 2).otherwise(1)
    original, perturbed = (
        prices.amount_prediction(df, ANALYSIS_PERIOD)
        .select("predicted_amount")
        .toArrow()
        for df in (trips_df, trips_df.withColumn("total_amount", doubled_amount))
    )
    assert (
        len(original) == (select(odd_dir, RIDES_SQL).month == 5).sum()
        and np.isfinite(original[0]).all()
    )
    assert_same_rows(original, perturbed)


def test_passenger_imputation_outperforms_mean_baseline_on_holdout_days(
    spark, sample_dir
):
    trips = to_pandas(queries.passenger_count_imputation(spark, sample_dir))
    train, test = (trips[trips.role == role] for role in ("train", "test"))
    assert set(test.pickup_datetime.dt.day) == {5, 10, 15, 20, 25, 30}
    baseline_mse = ((test.passenger_count - train.passenger_count.mean()) ** 2).mean()
    assert (
        (test.passenger_count - test.expected_passengers) ** 2
    ).mean() <= 0.97 * baseline_mse


def test_imputation_covers_edge_cases_and_has_no_target_leakage(spark, odd_dir):
    trips_df = feed.period_trips(spark, odd_dir, keep=["pulocationid"])
    perturbed_count = when(dayofmonth("pickup_datetime") % 5 == 0, 9).otherwise(
        col("passenger_count")
    )
    original, perturbed = (
        party_size.passenger_count_imputation(df)
        .select("expected_passengers")
        .toArrow()
        for df in (trips_df, trips_df.withColumn("passenger_count", perturbed_count))
    )
    assert (
        len(original) == trips_df.count()
        and original[0].to_pandas().between(1, 9).all()
    )
    assert_same_rows(original, perturbed)


def test_forecast_reports_actuals_and_baseline_with_bounded_error(spark, data_dir):
    pickups = select(data_dir, "FROM period_trips").pickup_datetime
    hours = pd.date_range("2023-01-01", "2023-05-31 23:00", freq="h")
    counts = pickups.dt.floor("h").value_counts().reindex(hours, fill_value=0)
    baseline = (
        counts.where(hours.month < 5)
        .groupby([hours.weekday, hours.hour])
        .transform("mean")
    )

    may = to_pandas(queries.hourly_demand_forecast(spark, data_dir))

    assert list(may.hour_start) == list(hours[hours.month == 5])
    assert list(may.actual_trips) == list(counts[may.hour_start])
    np.testing.assert_allclose(may.baseline_trips, baseline[may.hour_start])
    mae = (
        may[["forecast_trips", "baseline_trips"]]
        .sub(may.actual_trips, axis=0)
        .abs()
        .mean()
    )
    assert (
        may.forecast_trips.min() >= 0 and mae.forecast_trips <= 1.1 * mae.baseline_trips
    )


def test_forecast_is_independent_of_holdout_month(spark, sample_dir):
    trips_df = feed.period_trips(spark, sample_dir)
    original_df, without_may_df, doubled_may_df = (
        demand.hourly_demand_forecast(df, ANALYSIS_PERIOD).drop("actual_trips")
        for df in (
            trips_df,
            trips_df.where("month < 5"),
            trips_df.union(trips_df.where("month = 5")),
        )
    )
    assert_same_rows(without_may_df, original_df)
    assert_same_rows(doubled_may_df, original_df)


def test_forecast_tracks_trend_despite_outliers():
    rng = np.random.default_rng(5)
    days = np.arange(151)
    expected = rng.uniform(200, 2_000, (7, 24))[days % 7] * (1 + days[:, None] / 1_000)
    history = rng.poisson(expected[:120])
    history[23], history[110, 7] = 0, 1_000_000
    assert (
        np.abs(demand.forecast(history, days[120:]) / expected[120:] - 1).mean() < 0.015
    )


def test_segments_are_compact_converged_and_ordered_by_amount(spark, sample_dir):
    labelled = to_pandas(queries.trip_segments(spark, sample_dir))
    minutes = (
        labelled.dropoff_datetime - labelled.pickup_datetime
    ).dt.total_seconds() / 60
    logs = np.log(
        np.column_stack([labelled.total_amount, labelled.trip_distance, minutes])
    )
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    labels = labelled.segment.to_numpy() - 1
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(labelled) == len(select(sample_dir, RIDES_SQL))
    assert labelled.groupby("segment").total_amount.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.15 * (points**2).sum()


def test_every_valid_ride_in_edge_case_data_gets_a_segment(spark, odd_dir):
    labelled = to_pandas(queries.trip_segments(spark, odd_dir))
    assert (
        len(labelled) == len(select(odd_dir, RIDES_SQL))
        and labelled.segment.between(1, 5).all()
    )
    assert labelled.groupby(list(queries.RIDE_COLUMNS)).segment.nunique().max() == 1


def test_segmentation_handles_small_samples_and_constant_features(spark):
    df = make_rides(
        spark, {1: [(2, 10, 50), (2, 10, 5), (2, 10, 5), (2, 10, -5), (0, 10, 5)]}
    )
    labelled = segments.trip_segments(df).select("total_amount", "segment").collect()
    assert sorted(map(tuple, labelled)) == [(5, 1), (5, 1), (50, 2)]


def test_multivariate_outliers_get_high_anomaly_scores(spark, sample_dir):
    trips_df = feed.trips(spark, sample_dir, keep=anomalies.ANOMALY_INPUTS)
    distance = col("trip_distance")
    second = F.second("pickup_datetime")
    # Inject synthetic anomalies: an airport fare for a short ride, and a long ride in four minutes.
    anomaly_type = when((second == 7) & distance.between(1, 2), "amount")
    anomaly_type = anomaly_type.when(
        (second == 8) & distance.between(10, 15), "duration"
    )
    early_dropoff = col("pickup_datetime") + expr("INTERVAL 4 MINUTES")
    overrides = {
        "planted": anomaly_type,
        "total_amount": when(anomaly_type == "amount", 75.0).otherwise(
            col("total_amount")
        ),
        "dropoff_datetime": coalesce(
            when(anomaly_type == "duration", early_dropoff), "dropoff_datetime"
        ),
    }

    scored = to_pandas(anomalies.trip_anomaly_scores(trips_df.withColumns(overrides)))

    injected = scored[scored.planted.notna()]
    assert len(injected) > 100 and scored.anomaly_score.median() < 2
    assert (injected.anomaly_score > scored.anomaly_score.quantile(0.95)).mean() >= 0.95
    assert (injected.oddest_measure == injected.planted).mean() >= 0.9


def test_every_edge_case_trip_gets_a_finite_anomaly_score(spark, odd_dir):
    scores = to_pandas(queries.trip_anomaly_scores(spark, odd_dir)).anomaly_score
    assert (
        len(scores) == len(select(odd_dir, "FROM trips")) and np.isfinite(scores).all()
    )
