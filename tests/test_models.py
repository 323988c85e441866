"""Tests validating the models against their equations, holdout data and synthetic patterns."""

import itertools
import random
from datetime import date

import numpy as np
import pytest

from airtally import Tables
from airtally.errors import ConvergenceError
from airtally.models import queries, schedule_clusters
from airtally.models.additive import fit_additive
from airtally.models.rating_gaps import estimate_ratings
from airtally.operators.columns import cast_measures, parse_air_seconds
from airtally.operators.spots import count_spots, aggregate_per_spot
from airtally.periods import LAST_WEEK
from tests.builders import make_airing, make_tables, collect_sorted_rows
from tests.compare import assert_same_rows


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def tables(spark, request) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def assert_effects_balance(tables: Tables) -> None:
    is_training_row = "demo = 'HH' AND act_ratings > 0 AND station IS NOT NULL AND air_program IS NOT NULL"
    train_df = cast_measures(tables.tracked_airings()).where(is_training_row)
    train_df = train_df.selectExpr(
        "station", "air_program AS program", "ln(act_ratings) AS y"
    ).toPandas()
    train_df["y"] -= train_df["y"].mean()
    result_pdf = queries.station_rating_effects(tables.spark, tables.path).toPandas()
    effects = {
        factor: group.set_index("factor_value")
        for factor, group in result_pdf.groupby("factor")
    }
    for factor, other_factor in [("station", "program"), ("program", "station")]:
        other_effects = effects[other_factor]["effect"].to_dict()
        residuals = {}
        for key, other_key, y in zip(
            train_df[factor], train_df[other_factor], train_df["y"]
        ):
            residuals.setdefault(key, []).append(y - other_effects[other_key])
        assert effects[factor]["feed_rows"].to_dict() == {
            key: len(v) for key, v in residuals.items()
        }
        expected = {key: sum(v) / (len(v) + 5) for key, v in residuals.items()}
        assert effects[factor]["effect"].to_dict() == pytest.approx(expected, abs=0.001)


def test_rating_effects_satisfy_normal_equations(tables):
    assert_effects_balance(tables)


def test_rating_effects_satisfy_normal_equations_with_disjoint_programs(
    spark, tmp_path
):
    rows = [
        make_airing(station=f"Q{n}", air_program=f"Own {n}", act_ratings=str(3**n))
        for n in range(4)
        for _ in range(500 * (n + 1))
    ]
    assert_effects_balance(make_tables(spark, tmp_path, rows))


def test_rating_estimates_outperform_baseline(spark, sample_dir):
    estimates = estimate_ratings(
        Tables(spark, sample_dir).dated_airings(), LAST_WEEK.start
    )
    holdout_pdf = estimates.predictions.where("row_role = 'holdout'").toPandas()
    mae = (holdout_pdf.predicted_rating - holdout_pdf.actual_rating).abs().mean()
    assert estimates.model_error == pytest.approx(mae)
    assert mae <= 0.75 * estimates.guess_error


def test_rating_estimates_are_robust_to_heavily_duplicated_row(spark, sample_dir):
    airings_df = Tables(spark, sample_dir).dated_airings()
    outliers_df = airings_df.where(
        f"act_ratings = '0.00' AND air_date < DATE'{LAST_WEEK.start}'"
    )
    duplicates_df = (
        outliers_df.orderBy("row_id")
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 10000)) AS n")
    )
    estimates = estimate_ratings(
        airings_df.union(duplicates_df.drop("n")), LAST_WEEK.start
    )
    assert (
        duplicates_df.count() == 10_000
        and estimates.model_error <= 0.75 * estimates.guess_error
    )


def test_fit_additive_counts_each_distinct_airing_once(spark):
    rows = [("many", n, 1.0) for n in range(1000)] + [
        ("few", n % 3, 0.0) for n in range(5000)
    ]
    df = spark.createDataFrame(rows, "station string, spot int, level double")
    model = fit_additive(df, ["level"], ["station"], ["spot"])
    assert model.means["level"] == pytest.approx(1000 / 1003)


def test_predicts_all_non_training_rows_without_target_leakage(spark, hostile_dir):
    airings_df = cast_measures(Tables(spark, hostile_dir).dated_airings())
    is_training_row = f"act_ratings >= 0 AND air_date < DATE'{LAST_WEEK.start}'"
    predictions_df = estimate_ratings(airings_df, LAST_WEEK.start).predictions
    expected_df = airings_df.where(f"({is_training_row}) IS NOT TRUE").selectExpr(
        "row_id",
        "IF(act_ratings >= 0, 'holdout', 'missing') AS row_role",
        "IF(act_ratings >= 0, act_ratings, NULL) AS actual_rating",
    )
    assert_same_rows(predictions_df.drop("predicted_rating"), expected_df)
    assert predictions_df.where(
        "(predicted_rating BETWEEN 0 AND 100) IS NOT TRUE"
    ).isEmpty()

    masked_df = airings_df.selectExpr(
        "* EXCEPT (act_ratings, act_impression)",
        f"IF({is_training_row}, act_ratings, -9) AS act_ratings",
    )
    masked_predictions_df = estimate_ratings(masked_df, LAST_WEEK.start).predictions
    columns = ("row_id", "predicted_rating")
    assert_same_rows(
        masked_predictions_df.select(*columns), predictions_df.select(*columns)
    )


def hourly_shares(tables: Tables, stations: list[str]) -> np.ndarray:
    spots_df = parse_air_seconds(aggregate_per_spot(tables.dated_airings())).dropna(
        subset="air_second"
    )
    counts = {station: np.zeros(24) for station in stations}
    for spot in spots_df.collect():
        if spot.station in counts:
            counts[spot.station][spot.air_second // 3600] += 1
    return np.array([count / count.sum() for count in counts.values()])


def test_every_station_is_assigned_to_nearest_centroid(spark, sample_dir):
    result_pdf = (
        queries.station_schedule_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("station")
    )
    assert (
        list(result_pdf.cluster_no.unique()) == [0, 1, 2, 3]
        and result_pdf.spots.min() >= 5
    )
    profiles = hourly_shares(Tables(spark, sample_dir), list(result_pdf.station))
    centroids = np.array(
        [profiles[result_pdf.cluster_no == n].mean(axis=0) for n in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(result_pdf.cluster_no)
    assert list(result_pdf.distance) == pytest.approx(distances.min(axis=1))


def test_clustering_matches_brute_force_optimum(spark, tmp_path):
    rng = random.Random(0)
    stations = [f"Q{n}" for n in range(7)]
    rows = [
        make_airing(station=station, air_time=f"{rng.randrange(6)}:{minute}")
        for station in stations
        for minute in range(8)
    ]
    tables = make_tables(
        spark, tmp_path, rows, roster=[{"station": s} for s in stations]
    )
    profiles = hourly_shares(tables, stations)
    min_cost = min(
        sum(
            profiles[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in range(4)
        )
        for labels in map(np.array, itertools.product(range(4), repeat=7))
        if len(set(labels)) == 4
    )
    result_df = queries.station_schedule_clusters(spark, tables.path)
    assert sum(row.distance for row in result_df.collect()) == pytest.approx(min_cost)


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    hours = {"QAAA": 9, "QBBB": 20, "QCCC": 9, "QOFF": 1}
    rows = [
        make_airing(station=s, air_time=f"{h}:{m}")
        for s, h in hours.items()
        for m in range(5)
    ]
    result_df = queries.station_schedule_clusters(
        spark, make_tables(spark, tmp_path, rows).path
    )
    assert collect_sorted_rows(result_df) == [
        ("QAAA", 5, 0, 0.0),
        ("QBBB", 5, 1, 0.0),
        ("QCCC", 5, 0, 0.0),
    ]


def test_clustering_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(schedule_clusters, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        queries.station_schedule_clusters(spark, sample_dir)


def test_empty_cluster_is_reseeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        schedule_clusters, "_seed", lambda *_: [[[0.0] * 24] + [[9.0] * 24] * 2]
    )
    hours = {"QAAA": 9, "QBBB": 20, "QCCC": 1}
    rows = [
        make_airing(station=s, air_time=f"{h}:{m}")
        for s, h in hours.items()
        for m in range(5)
    ]
    result_df = queries.station_schedule_clusters(
        spark, make_tables(spark, tmp_path, rows).path
    )
    assert collect_sorted_rows(result_df) == [
        ("QAAA", 5, 0, 0.0),
        ("QBBB", 5, 1, 0.0),
        ("QCCC", 5, 2, 0.0),
    ]


def test_forecast_uses_old_history_and_is_robust_to_outlier_day(spark, tmp_path):
    days = [date.fromordinal(LAST_WEEK.start.toordinal() - n) for n in range(100, 142)]
    rows = [
        make_airing(air_date=f"{day:%m/%d/%Y}", air_time=f"20:{n // 60}:{n % 60}")
        for day in days
        for n in range(3000 if day == days[9] else 10)
    ]
    forecast_df = queries.station_volume_forecast(
        spark, make_tables(spark, tmp_path, rows).path
    )
    assert [row.predicted_spots for row in forecast_df.collect()] == pytest.approx(
        [10] * 7, abs=2
    )


def test_forecast_covers_every_known_station_and_day(spark, tables):
    daily_counts = (
        count_spots(tables.promos(), ["station", "air_date"]).dropna().collect()
    )
    spot_counts = {(station, day.toordinal()): n for station, day, n in daily_counts}
    known_stations = {
        station for station, day, _ in daily_counts if day < LAST_WEEK.start
    }
    forecast_rows = queries.station_volume_forecast(spark, tables.path).collect()
    assert sorted(row[:4] for row in forecast_rows) == [
        (
            s,
            day,
            spot_counts.get((s, day.toordinal()), 0),
            spot_counts.get((s, day.toordinal() - 7), 0),
        )
        for s in sorted(known_stations)
        for day in LAST_WEEK.dates()
    ]
    assert all(0 <= row.predicted_spots < float("inf") for row in forecast_rows)


def test_forecast_outperforms_previous_week_baseline(spark, sample_dir):
    forecast_pdf = queries.station_volume_forecast(spark, sample_dir).toPandas()
    sse = ((forecast_pdf.predicted_spots - forecast_pdf.actual_spots) ** 2).sum()
    assert (
        sse
        <= 0.9 * ((forecast_pdf.last_week_spots - forecast_pdf.actual_spots) ** 2).sum()
    )


def test_forecast_learns_weekly_seasonality_and_ignores_target_week(spark, tmp_path):
    days = [date.fromordinal(LAST_WEEK.start.toordinal() + n) for n in range(-21, 7)]
    rows = [
        make_airing(air_date=f"{day:%m/%d/%Y}", air_time=f"20:{minute}")
        for day in days
        for minute in range(
            50 if day >= LAST_WEEK.start else 9 if day.weekday() == 6 else 2
        )
    ]
    forecast_df = queries.station_volume_forecast(
        spark, make_tables(spark, tmp_path, rows).path
    )
    predicted = [
        spots
        for _, spots in collect_sorted_rows(forecast_df, "air_date", "predicted_spots")
    ]
    assert predicted == pytest.approx([2] * 6 + [9])


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(0)

    def make_typical_airing(station: str, factor: float = 1, **overrides: str) -> dict:
        hour, base_rating, audience = {"QAAA": (20, 2.0, 9000), "QBBB": (7, 0.2, 300)}[
            station
        ]
        rating = factor * base_rating * rng.uniform(0.9, 1.1)
        measures = {
            "act_ratings": f"{rating:.3f}",
            "act_impression": f"{rating * audience:.0f}",
        }
        return (
            make_airing(station=station, air_time=f"{hour}:30") | measures | overrides
        )

    anomalies = [
        # These three would be normal at the other station.
        ("time", make_typical_airing("QAAA", air_time="7:30", act_ratings=None)),
        ("rating", make_typical_airing("QBBB", factor=10)),
        ("impressions", make_typical_airing("QBBB", act_impression="18000")),
        ("rating", make_typical_airing("QAAA", act_ratings="-50")),
        ("impressions", make_typical_airing("QAAA", act_impression="0")),
        ("impressions", make_typical_airing("QAAA", act_impression="-900000")),
        ("length", make_typical_airing("QAAA", duration_cml="300")),
        ("length", make_typical_airing("QAAA", duration_cml="-1e308")),
        ("length", make_airing(station="QNEW", duration_cml="3000", act_ratings=None)),
        ("length", make_airing(station=None, duration_cml="3000", act_ratings=None)),
    ]
    rows = [
        *(row for _, row in anomalies),
        *(make_typical_airing(s) for s in ("QAAA", "QBBB") for _ in range(400)),
    ]
    scores_df = queries.airing_anomaly_scores(
        spark, make_tables(spark, tmp_path, rows).path
    )
    top_ranked = collect_sorted_rows(
        scores_df.where(f"anomaly_rank <= {len(anomalies)}"), "row_id", "main_reason"
    )
    assert top_ranked == [(n, reason) for n, (reason, _) in enumerate(anomalies, 1)]


def test_every_tracked_airing_is_scored_and_ranked(spark, tables):
    scores_pdf = queries.airing_anomaly_scores(spark, tables.path).toPandas()
    assert (
        len(scores_pdf)
        == scores_pdf.row_id.nunique()
        == tables.tracked_airings().count()
    )
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert list(scores_pdf.anomaly_rank) == list(
        scores_pdf.anomaly_score.rank(0, "min", ascending=False)
    )
