"""Tests that validate the models against reference solutions and held-out trips."""

import math
import random
import shutil
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from tests.comparing import assert_rows, connect_duckdb
from tests.made_up import make_trip, make_trips_df
from triplake.feeds import YELLOW
from triplake.months import Month
from triplake.plans.models import demand, fares, jobs
from triplake.plans.models.durations import DurationModel, select_timed_trips
from triplake.plans.models.tips import TipModel
from triplake.sources.dataset import read_trips, read_zones
from triplake.sources.literals import create_literal_df

METERED_TRIP_SCHEMA = "feed string, miles double, minutes double, fare double"
BEFORE_JUNE = "tpep_pickup_datetime < TIMESTAMP '2024-06-01'"


def scalar(data_dir, sql):
    with connect_duckdb(data_dir) as db:
        return db.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize(("feed", "prefix"), [("yellow", "tpep"), ("green", "lpep")])
def test_fare_model_matches_least_squares_fit(spark, medium_data, feed, prefix):
    with connect_duckdb(medium_data) as db:
        rows = db.sql(f"""SELECT 1, trip_distance, minutes, fare_amount
                FROM (SELECT *, epoch({prefix}_dropoff_datetime - {prefix}_pickup_datetime) / 60
                                AS minutes FROM {feed}_trips)
                WHERE ratecodeid = 1 AND fare_amount > 0 AND minutes BETWEEN 1 AND 180
                  AND trip_distance > 0 AND trip_distance < 100""").fetchall()
    features = np.array(rows)[:, :3]
    fare = np.array(rows)[:, 3]
    coefficients = np.linalg.lstsq(features, fare)[0]
    errors = np.abs(fare - features @ coefficients)
    rmse = math.sqrt(np.mean(errors**2))
    fitted = jobs.fare_model(spark, medium_data).where(col("feed") == feed).first()
    assert fitted[1:] == pytest.approx(
        (len(rows), *coefficients, rmse, sum(errors > 4 * rmse)), rel=1e-9
    )


def test_fit_tariffs_handles_exact_fit_and_rank_deficient_data(spark):
    rng = random.Random(7)
    samples = [
        (rng.randint(1, 999) / 100, rng.randint(60, 999) / 60) for _ in range(200)
    ]
    rows = [
        ("perfect", miles, minutes, 2.5 + 1.7 * miles + 0.3 * minutes)
        for miles, minutes in samples
    ]
    rows += [("in step", miles, 3 * miles + 1, minutes) for miles, minutes in samples]
    rows += [("one distance", 0.1, minutes, miles) for miles, minutes in samples]
    rows += [("two trips", 1.1, 7.0, 9.0), ("two trips", 2.3, 5.0, 8.0)]
    null_fit = (None,) * 5
    assert_rows(
        fares.fit_tariffs(create_literal_df(spark, rows, METERED_TRIP_SCHEMA)),
        [
            ("perfect", 200, 2.5, 1.7, 0.3, 0.0, 0),
            ("in step", 200, *null_fit),
            ("one distance", 200, *null_fit),
            ("two trips", 2, *null_fit),
        ],
    )


def test_duration_model_outperforms_mean_baseline(spark, medium_data):
    mean = scalar(
        medium_data,
        f"""SELECT avg(minutes)
            FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes
                  FROM yellow_trips)
            WHERE {BEFORE_JUNE} AND minutes BETWEEN 1 AND 180
              AND trip_distance > 0 AND trip_distance < 100""",
    )
    holdout_pdf = jobs.trip_duration_model(spark, medium_data).toPandas()
    errors = (holdout_pdf.minutes - holdout_pdf.predicted_minutes).abs()
    assert (
        errors.notna().all()
        and errors.mean() < 0.5 * (holdout_pdf.minutes - mean).abs().mean()
    )


def test_tip_model_outperforms_mean_baseline(spark, medium_data):
    mean = scalar(
        medium_data,
        f"""SELECT avg(tip_amount) FROM yellow_trips
            WHERE {BEFORE_JUNE} AND payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0""",
    )
    holdout_pdf = jobs.tip_model(spark, medium_data).toPandas()
    card_pdf = holdout_pdf[holdout_pdf.payment_type == 1]
    assert (holdout_pdf.predicted_tip > 0).all() and len(card_pdf) < len(holdout_pdf)
    mae = (card_pdf.tip_amount - card_pdf.predicted_tip).abs().mean()
    assert mae < 0.6 * (card_pdf.tip_amount - mean).abs().mean()


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    with connect_duckdb(medium_data) as db:
        last_week_counts = db.sql(
            """SELECT pulocationid, isodow(tpep_pickup_datetime), count(*) FROM yellow_trips
               WHERE tpep_pickup_datetime::DATE BETWEEN '2024-05-25' AND '2024-05-31'
               GROUP BY 1, 2"""
        ).fetchall()
    baseline = {(zone, weekday): count for zone, weekday, count in last_week_counts}
    june_trip_count = scalar(
        medium_data,
        """SELECT count(*) FROM yellow_trips JOIN zones ON pulocationid = locationid
           WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2024-06'""",
    )
    rows = jobs.zone_demand_forecast(spark, medium_data).collect()
    assert (
        len(rows) == 260 * 30
        and sum(row.actual_trips for row in rows) == june_trip_count
    )
    assert min(row.forecast_trips for row in rows) >= 0
    baseline_sse = sum(
        (n - baseline.get((zone, day.isoweekday()), 0)) ** 2 for zone, day, n, _ in rows
    )
    assert sum((n - forecast) ** 2 for _, _, n, forecast in rows) < 0.7 * baseline_sse


def test_forecast_level_is_robust_to_outlier_dates_and_duplicates(spark):
    days = [datetime(2024, 5, 31) - timedelta(days=offset) for offset in range(14)]
    trips = [make_trip(pickup=day) for day in days * 50] + [
        make_trip(pickup=datetime(2024, 3, 1))
    ]
    zones_df = create_literal_df(spark, [(142,)], "locationid bigint")
    rows = demand.forecast_demand(
        make_trips_df(spark, trips), zones_df, YELLOW, Month(2024, 6)
    ).collect()
    assert [row.forecast_trips for row in rows] == pytest.approx([50] * 30, abs=0.5)

    duplicated_df = make_trips_df(spark, trips + [make_trip(pickup=days[9])] * 20_000)
    rows = demand.forecast_demand(
        duplicated_df, zones_df, YELLOW, Month(2024, 6)
    ).collect()
    assert sum(row.forecast_trips for row in rows) < 1.5 * 50 * 30


def test_prior_year_trip_contributes_to_forecast(spark):
    def forecast_zone_total(trips):
        forecast_df = demand.forecast_demand(
            make_trips_df(spark, trips), zones_df, YELLOW, Month(2024, 6)
        )
        return (
            forecast_df.where("locationid = 7").agg(F.sum("forecast_trips")).first()[0]
        )

    zones_df = create_literal_df(spark, [(7,), (142,)], "locationid bigint")
    trips = [
        make_trip(pickup=datetime(2024, 5, 31) - timedelta(days=offset))
        for offset in range(400)
    ]
    assert forecast_zone_total(trips) == 0
    assert (
        forecast_zone_total(
            [*trips, make_trip(pickup=datetime(2023, 9, 1), pulocationid=7)]
        )
        > 0.001
    )


def test_holdout_month_does_not_leak_into_training(spark, small_data, tmp_path):
    trips_df = read_trips(spark, small_data, YELLOW)
    holdout_df = trips_df.where(to_date(YELLOW.pickup) >= "2024-06-01")
    high_tip_df = holdout_df.withColumn("tip_amount", col("tip_amount") * 3)
    slow_df = select_timed_trips(holdout_df, YELLOW).drop("minutes")
    slow_df = slow_df.withColumn(
        YELLOW.dropoff, col(YELLOW.pickup) + expr("INTERVAL 170 MINUTES")
    )
    trips_df.union(high_tip_df).union(slow_df).write.parquet(
        str(tmp_path / "yellow_trips.parquet")
    )
    shutil.copy(f"{small_data}/zones.parquet", tmp_path)
    for job in (jobs.trip_duration_model, jobs.tip_model, jobs.zone_demand_forecast):
        original, altered = (
            job(spark, data_dir).collect() for data_dir in (small_data, str(tmp_path))
        )
        assert {round(row[-1], 6) for row in original} == {
            round(row[-1], 6) for row in altered
        }


@pytest.mark.parametrize(
    "known",
    [
        [],
        [make_trip()],
        [make_trip(), make_trip(trip_distance=50.0, pulocationid=None)],
    ],
)
def test_predictions_are_finite_with_minimal_training_data(spark, known):
    train_df = make_trips_df(spark, known)
    test_df = make_trips_df(
        spark, [make_trip(pulocationid=zone, extra=-50.0) for zone in (None, 999)]
    )
    durations_df = DurationModel.fit(
        select_timed_trips(train_df, YELLOW), YELLOW
    ).predict(test_df)
    assert [1 <= row.predicted_minutes <= 180 for row in durations_df.collect()] == [
        True,
        True,
    ]
    tips_df = TipModel.fit(train_df, YELLOW).predict(test_df)
    assert [row.predicted_tip for row in tips_df.collect()] == [
        2.0 if known else 0.0
    ] * 2


def test_zone_clustering_converges_and_is_deterministic(spark, small_data):
    with connect_duckdb(small_data) as db:
        count_rows = db.sql(
            """SELECT locationid, hour(tpep_pickup_datetime) AS hour, count(*)
               FROM yellow_trips JOIN zones ON pulocationid = locationid
               WHERE hour IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    hourly_counts = {zone: np.zeros(24) for zone, _, _ in sorted(count_rows)}
    for zone, hour, count in count_rows:
        hourly_counts[zone][hour] = count
    rows = sorted(jobs.zone_demand_clusters(spark, small_data).collect())
    assert [row[:2] for row in rows] == [
        (zone, counts.sum()) for zone, counts in hourly_counts.items()
    ]

    shares = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(rows)), clusters] <= distances.min(axis=1) + 1e-9
    ).all()

    trips_df = read_trips(spark, small_data, YELLOW)
    zones_df = read_zones(spark, small_data)
    repartitioned_df = demand.build_hourly_profiles(
        trips_df.repartition(5), zones_df, YELLOW
    ).repartition(3)
    assert_rows(demand.cluster_profiles(repartitioned_df, 4).drop("profile"), rows)


@pytest.mark.parametrize(
    "peaks", [[], [0.5] * 3, [0.1, 0.9, 0.9], [0.0] * 30 + [1e-4, 2e-4, 1.0]]
)
def test_cluster_count_matches_distinct_profile_count(spark, peaks):
    rows = [(zone, [peak, 1 - peak]) for zone, peak in enumerate(peaks)]
    profiles_df = create_literal_df(
        spark, rows, "pulocationid bigint, profile array<double>"
    )
    clusters = {
        row.cluster for row in demand.cluster_profiles(profiles_df, 4).collect()
    }
    assert clusters == set(range(len(set(peaks))))
