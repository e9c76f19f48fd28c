"""Tests for the models against held-out data, synthetic ground truth and brute-force solutions."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motevault.models import (
    anomalies,
    calibration,
    channel_fit,
    faults,
    forecast,
    kriging,
    profiles,
)
from motevault.models.linear import fit_linear
from motevault.plans import models
from motevault.plans.inputs import STUDY_DAY, STUDY_START, Inputs
from tests import planted
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    reading,
    collect_rows,
    get_sample_tables_dir,
    write_tables,
)

HOURLY_SCHEMA = "station string, hour_start timestamp, pm25 double"


def mean_absolute_error(
    result: pd.DataFrame, prediction_col: str, label_col: str
) -> float:
    return (result[prediction_col] - result[label_col]).abs().mean()


@pytest.fixture(scope="module", params=["planted", "sf0.01"])
def healthy_tables(request, spark, tmp_path_factory) -> str:
    if request.param == "planted":
        return write_tables(
            tmp_path_factory.mktemp("healthy"), planted.make_healthy_network()
        )
    return get_sample_tables_dir(request.param)


@pytest.fixture(params=["planted", "sf0.1"])
def faulty_tables(request, spark, tmp_path) -> str:
    if request.param == "planted":
        return write_tables(tmp_path, planted.make_faulty_network())
    return get_sample_tables_dir(request.param)


def test_calibration_removes_most_error_on_held_out_hours(spark, healthy_tables):
    result = models.learn_pm25_calibration(spark, healthy_tables).toPandas()
    assert (result.calibrated_pm25 >= 0).all()
    raw_mae = mean_absolute_error(result, "pm25", "reference_pm25")
    assert (
        mean_absolute_error(result, "calibrated_pm25", "reference_pm25") < 0.4 * raw_mae
    )


def test_calibration_ignores_held_out_references_and_handles_no_references(
    spark, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    monitors_df = inputs.table("monitor_hours")

    def calibrate(references_df):
        result_df = calibration.calibrate_pm25(
            inputs.readings(), references_df, STUDY_START
        )
        return collect_rows(result_df, "station", "hour_start", "calibrated_pm25")

    training_df = monitors_df.where(F.col("hour_start") < STUDY_START)
    assert_same_rows(calibrate(monitors_df), calibrate(training_df))
    held_out_df = inputs.hourly_pm25().where(F.col("hour_start") >= STUDY_START)
    assert_same_rows(calibrate(monitors_df.limit(0)), collect_rows(held_out_df))


def test_linear_fit_shrinkage_decreases_with_sample_size(spark):
    def fit_and_predict(row_count: int) -> float:
        training_df = spark.range(row_count).selectExpr("1D AS feature", "3D AS label")
        prediction = fit_linear(training_df, ["feature"], "label")
        return spark.range(1).selectExpr("1D AS feature").select(prediction).first()[0]

    sizes = [0, 1, 4, 5, 1000]
    assert list(map(fit_and_predict, sizes)) == pytest.approx(
        [3 * n / (n + 0.5) for n in sizes]
    )


def test_forecast_beats_persistence_baseline(spark, healthy_tables):
    result = models.forecast_pm25(spark, healthy_tables).toPandas()
    assert (result.forecast_pm25 >= 0).all()
    baseline_mae = mean_absolute_error(result, "pm25", "actual_pm25")
    assert (
        mean_absolute_error(result, "forecast_pm25", "actual_pm25") < 0.8 * baseline_mae
    )

    values = result.set_index(["station", "hour_start"]).pm25
    lead_values = values.reindex(
        zip(result.station, result.hour_start + timedelta(hours=6), strict=True)
    )
    np.testing.assert_array_equal(result.actual_pm25, lead_values)


def test_forecast_does_not_leak_future_data(spark, awkward_tables):
    hourly_df = Inputs(spark, awkward_tables).hourly_pm25()
    up_to_cutoff = F.col("hour_start") <= at("07 02:00")
    with_future_df = forecast.forecast_pm25(hourly_df, STUDY_START).where(up_to_cutoff)
    without_future_df = forecast.forecast_pm25(
        hourly_df.where(up_to_cutoff), STUDY_START
    )
    assert_same_rows(
        collect_rows(with_future_df.drop("actual_pm25")),
        collect_rows(without_future_df.drop("actual_pm25")),
    )


def test_fault_classifier_has_high_macro_f1_on_held_out_days(spark, faulty_tables):
    result = models.classify_sensor_faults(spark, faulty_tables).toPandas()
    assert result.confidence.between(0, 1).all()
    labelled = result.dropna(subset="verdict")
    f1_scores = []
    for verdict in faults.VERDICTS:
        actual = labelled.verdict == verdict
        predicted = labelled.predicted == verdict
        f1_scores.append(
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
        )
    assert np.mean(f1_scores) > 0.85


def test_fault_classifier_ignores_held_out_labels_and_handles_no_labels(
    spark, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    checks_df = inputs.table("field_checks")

    def classify(labels_df):
        return faults.classify_faults(inputs.readings(), labels_df, STUDY_DAY)

    with_future_df = classify(checks_df)
    assert collect_rows(with_future_df.dropna(), "date", "verdict") == [
        (STUDY_DAY, "noisy")
    ]
    without_future_df = classify(checks_df.where(F.col("date") < STUDY_DAY))
    assert_same_rows(
        collect_rows(with_future_df.drop("verdict")),
        collect_rows(without_future_df.drop("verdict")),
    )
    assert set(
        collect_rows(classify(checks_df.limit(0)), "predicted", "confidence")
    ) == {("ok", 0.0)}


@pytest.mark.parametrize("peaks", [[3], [3, 9], [3, 9, 15, 21], [*[3] * 40, 9, 15, 21]])
def test_stations_with_same_diurnal_profile_share_cluster(spark, peaks):
    rows = [
        {
            "station": f"{peak} {index}",
            "hour_start": at(f"01 {hour:02d}:00"),
            "pm25": (25.0 if hour == peak else 1.0) * 2 ** (index % 3),
        }
        for index, peak in enumerate(peaks)
        for hour in range(24)
    ]
    incomplete = {"station": "incomplete", "hour_start": at("01 00:00"), "pm25": 1.0}
    result = profiles.cluster_profiles(
        make_df(spark, [*rows, incomplete], HOURLY_SCHEMA)
    ).toPandas()
    assert len(result) == len(peaks)
    assert set(result.cluster_id) == set(range(len(set(peaks))))
    assert result.distance.max() < 1e-9


def test_stations_are_assigned_to_nearest_centroid(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    station_profiles = profiles.build_station_profiles(
        Inputs(spark, tables_dir).hourly_pm25()
    ).toPandas()
    result = (
        models.cluster_station_profiles(spark, tables_dir)
        .toPandas()
        .merge(station_profiles, on="station")
    )
    points = np.stack(result.profile)
    centroids = np.stack(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1))


def huber_loss(a, b, slope, intercept) -> float:
    abs_residual = np.abs(b - slope * a - intercept)
    return np.where(abs_residual <= 1, abs_residual**2 / 2, abs_residual - 0.5).mean()


def minimize_convex(objective, low: float, high: float) -> float:
    for _ in range(70):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def find_min_huber_loss(a, b) -> float:
    def min_loss_for_slope(slope: float) -> float:
        offsets = b - slope * a
        return minimize_convex(
            lambda c: huber_loss(a, b, slope, c), offsets.min(), offsets.max()
        )

    return minimize_convex(min_loss_for_slope, -1e4, 1e4)


@pytest.mark.parametrize("max_unbinned", [0, 250, channel_fit.MAX_UNBINNED_PAIRS])
def test_robust_fit_minimizes_huber_loss(spark, max_unbinned):
    rng = np.random.default_rng(4)
    a = rng.gamma(2, 10, 300).round(1)
    narrow_a = 500 + rng.integers(0, 3, 300) / 10
    sensors = {
        "exact": (a, 2 * a + 3),
        "tight": (a, a + rng.normal(0, 0.01, 300) + 1),
        "outliers": (
            a,
            np.where(rng.random(300) < 0.3, rng.uniform(0, 900, 300), a * 0.9),
        ),
        "half dead": (a, np.where(np.arange(300) % 2, a, 0)),
        "unrelated": (rng.uniform(0, 1000, 300), rng.uniform(0, 1000, 300)),
        "nearly stuck": (np.where(np.arange(300) == 0, 21.5, 21.4), a),
        "narrow and steep": (narrow_a, (narrow_a - 500) * 900 + rng.uniform(0, 3, 300)),
    }
    ineligible_sensors = {
        "too few": (a[:29], a[:29]),
        "stuck": (np.full(40, 5.0), a[:40]),
    }
    rows = [
        reading("a", None, sensor=sensor, pm2_5_atm_a=x, pm2_5_atm_b=y)
        for sensor, pairs in (sensors | ineligible_sensors).items()
        for x, y in [*zip(*pairs, strict=True), (1.0, None), (-1.0, 5.0)]
    ]

    readings_df = make_df(spark, rows, "readings")
    fits = channel_fit.fit_channels(readings_df, max_unbinned=max_unbinned).collect()
    assert {fit.sensor: fit.pair_count for fit in fits} == dict.fromkeys(sensors, 300)
    for fit in fits:
        pairs = sensors[fit.sensor]
        assert fit.mean_loss == pytest.approx(
            huber_loss(*pairs, fit.slope, fit.intercept)
        )
        assert fit.mean_loss <= find_min_huber_loss(*pairs) * 1.001 + 1e-6, fit.sensor


def test_loss_lower_bound_holds_and_unconverged_fit_raises(monkeypatch):
    rng = np.random.default_rng(6)
    a, b = rng.uniform(0, 50, (2, 80))
    design = np.stack([a, np.ones(80)])
    min_loss = find_min_huber_loss(a, b)
    for coefs in rng.normal(0, 3, (20, 2)):
        assert (
            channel_fit._loss_lower_bound(
                design, b - coefs @ design, np.full(80, 1 / 80)
            )
            <= min_loss
        )

    monkeypatch.setattr(
        channel_fit, "_minimize", lambda *args: (args[-1], 1.01 * min_loss)
    )
    points = pd.DataFrame(
        {"a": a, "b": b, "copies": 1, "sensor": "s", "slope": 1, "intercept": 0}
    )
    with pytest.raises(ArithmeticError):
        channel_fit._fit_pairs(pa.table(points))


def test_robust_fit_is_optimal_for_every_sensor_with_enough_pairs(
    spark, awkward_tables
):
    readings = pd.read_parquet(f"{awkward_tables}/readings.parquet")
    pairs = readings[
        readings.pm2_5_atm_a.between(0, 1000) & readings.pm2_5_atm_b.between(0, 1000)
    ]
    counts = pairs.sensor.value_counts()

    fits = models.robust_channel_fit(spark, awkward_tables).collect()
    assert {fit.sensor: fit.pair_count for fit in fits} == counts[
        counts >= 30
    ].to_dict()
    for fit in fits:
        a, b = (
            pairs.loc[pairs.sensor == fit.sensor, ["pm2_5_atm_a", "pm2_5_atm_b"]]
            .to_numpy()
            .T
        )
        assert fit.mean_loss == pytest.approx(
            find_min_huber_loss(a, b), rel=1e-3, abs=1e-6
        )


def test_in_range_multivariate_outliers_get_high_anomaly_scores(spark, healthy_tables):
    readings_df = Inputs(spark, healthy_tables).readings()
    model = anomalies.fit_reading_model(readings_df)
    consistent_df = readings_df.where("abs(pm2_5_atm_a - pm2_5_atm_b) < 1")
    inliers_df = consistent_df.where("pm10_0_atm_a BETWEEN 5 AND 20")
    outliers_df = inliers_df.withColumn("pm10_0_atm_a", F.col("pm10_0_atm_a") * 5)

    inlier_scores = anomalies.score_readings(inliers_df, model).toPandas()
    outlier_scores = anomalies.score_readings(outliers_df, model).toPandas()
    assert 0.3 < inlier_scores.anomaly_score.median() < 1.5
    assert outlier_scores.anomaly_score.quantile(
        0.05
    ) > inlier_scores.anomaly_score.quantile(0.95)
    assert (outlier_scores.top_measure == "pm10_0_atm_a").mean() > 0.95


def test_top_anomalies_are_stable_across_tolerance_and_initialization(spark):
    readings_df = Inputs(spark, get_sample_tables_dir("sf0.01")).readings()

    def get_top_anomalies(**fit_options) -> set[int]:
        model = anomalies.fit_reading_model(readings_df, **fit_options)
        scores = anomalies.score_readings(readings_df, model).toPandas().anomaly_score
        return set(scores.nlargest(len(scores) // 100).index)

    baseline = get_top_anomalies()
    assert len(
        baseline & get_top_anomalies(tolerance=2e-4, start_rows=6000)
    ) >= 0.99 * len(baseline)


def test_every_reading_is_scored_unless_it_has_no_values(spark, awkward_tables):
    scores = models.score_reading_anomalies(spark, awkward_tables).toPandas()
    assert len(scores) == Inputs(spark, awkward_tables).readings().count()
    assert (np.isfinite(scores.anomaly_score) == (scores.measure_count > 0)).all()


def test_kriging_predicts_held_out_cells_across_antimeridian(spark):
    rng = np.random.default_rng(5)
    cells = pd.DataFrame(
        [
            (row, (column + 1800) % 3600 - 1800)
            for row in range(12)
            for column in range(1794, 1806)
        ],
        columns=["lat_index", "lon_index"],
        dtype="int32",
    )
    cells["station"] = cells.index.astype(str)
    cells["lat"], cells["lon"] = (cells.lat_index + 0.5) / 10, (
        cells.lon_index + 0.5
    ) / 10
    cells["elevation"] = rng.uniform(0, 2000, len(cells))
    ground_truth = pd.concat(
        cells.assign(
            hour_start=at("01 00:00") + timedelta(hours=hour),
            level=3
            + 0.5 * np.sin(4 * cells.lat + hour)
            + 0.5 * np.cos(4 * (cells.lon % 360) - hour)
            - 0.0005 * cells.elevation
            + rng.normal(0, 0.05, len(cells)),
        )
        for hour in range(12)
    )
    is_held_out = ground_truth.station.isin(cells.station[rng.random(len(cells)) < 0.3])
    training = ground_truth[~is_held_out & (rng.random(len(ground_truth)) < 0.9)]

    hourly_df = make_df(
        spark,
        training.assign(pm25=np.expm1(training.level)).to_dict("records"),
        HOURLY_SCHEMA,
    )
    cells_df = spark.createDataFrame(cells)
    levels_df = kriging.compute_cell_levels(
        hourly_df, cells_df.drop("lat_index", "lon_index")
    )
    model = kriging.fit_spatial_model(levels_df)
    terrain_df = cells_df.selectExpr("int(lat_index)", "int(lon_index)", "elevation")
    surface = kriging.krige(levels_df, terrain_df, model).toArrow().to_pandas()

    assert model.elevation_slope == pytest.approx(-0.0005, rel=0.1)
    held_out = ground_truth[is_held_out].merge(
        surface, on=["hour_start", "lat_index", "lon_index"]
    )
    assert len(held_out) == is_held_out.sum()
    assert (
        np.log1p(held_out.pm25) - held_out.level
    ).std() < 0.25 * held_out.level.std()
    assert (
        np.expm1(held_out.level).between(held_out.pm25_low, held_out.pm25_high).mean()
        > 0.85
    )

    tiled_results = (
        collect_rows(kriging.krige(levels_df, terrain_df, model, tile_cells=size))
        for size in (2, 7)
    )
    assert_same_rows(*tiled_results)


def test_search_radius_scales_with_variogram_range(spark, monkeypatch):
    rng = np.random.default_rng(7)
    lon_indices = np.arange(0, 80, 2)
    distances_km = 11.1195 * abs(lon_indices[:, None] - lon_indices)
    field = rng.multivariate_normal(
        np.full(40, 4), 0.25 * np.exp(-distances_km / 90), 200
    )
    rows = [
        {
            "lon_index": lon_index,
            "lon": (lon_index + 0.5) / 10,
            "hour": hour,
            "level": level,
        }
        for hour, values in enumerate(field)
        for lon_index, level in zip(lon_indices.tolist(), values, strict=True)
        if hour or lon_index in (0, 2)
    ]
    levels_df = make_df(
        spark, rows, "lon_index int, lon double, hour long, level double"
    ).selectExpr(
        "*", "0 AS lat_index", "0.05D AS lat", "0D AS elevation", "1L AS stations"
    )
    model = kriging.fit_spatial_model(levels_df)
    assert model.range_km == pytest.approx(90, rel=0.3)
    assert model.search_km == pytest.approx(3 * model.range_km)
    assert model.lag_bins >= (distances_km[0, 1:] <= 2 * model.search_km).sum()

    # In the first hour only two stations report, 133 and 111 km from this cell.
    terrain_df = spark.sql("SELECT 0 AS lat_index, 12 AS lon_index, 0D AS elevation")
    surface = collect_rows(kriging.krige(levels_df, terrain_df, model))
    kriging_matrix = np.ones((3, 3)) - np.diag([0, 0, 1])
    kriging_matrix[:2, :2] = model.covariance(
        distances_km[:2, :2]
    ) + model.nugget * np.eye(2)
    weights = np.linalg.solve(
        kriging_matrix, [*model.covariance(distances_km[6, :2]), 1]
    )[:2]
    assert len(surface) == len(field)
    assert min(surface)[3:5] == (
        2,
        pytest.approx(np.expm1(weights @ field[0, :2]), rel=1e-4),
    )

    monkeypatch.setattr(kriging, "_BATCH_ENTRIES", 1)
    assert_same_rows(collect_rows(kriging.krige(levels_df, terrain_df, model)), surface)


def make_irregular_levels() -> pd.DataFrame:
    """Build levels over four blocks and two weeks with gaps, varying positions and null elevations."""
    rng = np.random.default_rng(11)
    cells = [(row, column) for row in range(-6, 6, 2) for column in range(-9, 9, 3)]
    keys = [(*cell, hour) for cell in cells for hour in range(160, 180)]
    levels = pd.DataFrame(keys, columns=["lat_index", "lon_index", "hour"])
    return levels.assign(
        stations=1,
        level=rng.normal(3, 0.5, len(levels)),
        elevation=[None if row == 2 else 90.0 * row for row in levels.lat_index],
        lat=(levels.lat_index + np.where(rng.random(len(levels)) < 0.02, 0.9, 0.3))
        / 10,
        lon=(levels.lon_index + 0.4) / 10,
    )[rng.random(len(levels)) < 0.97]


def make_levels_df(spark, levels: pd.DataFrame):
    df = spark.createDataFrame(pa.Table.from_pandas(levels, preserve_index=False))
    return df.withColumns(
        {column: F.col(column).cast("int") for column in kriging.GRID_CELL}
    )


def test_blockwise_lag_bins_count_each_pair_once(spark):
    def haversine_km(*degrees):
        lat1, lon1, lat2, lon2 = map(np.radians, degrees)
        lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))

    levels = make_irregular_levels()
    indexed = levels.reset_index()
    pairs = indexed.merge(indexed, on="hour").query("index_x < index_y")
    centres = (
        (pairs[f"{i}_{side}"] + 0.5) / 10 for side in "xy" for i in kriging.GRID_CELL
    )
    pairs = pairs[haversine_km(*centres) <= 100]
    distance = haversine_km(pairs.lat_x, pairs.lon_x, pairs.lat_y, pairs.lon_y)
    level_diff = pairs.level_x - pairs.level_y
    elevation_diff = (pairs.elevation_x - pairs.elevation_y).fillna(0)
    bins = pd.concat(
        [distance, level_diff**2, level_diff * elevation_diff, elevation_diff**2],
        axis=1,
    ).groupby(distance // 3)

    weeks_df = kriging._pack_weeks(make_levels_df(spark, levels))
    assert weeks_df.count() == 2 * 36
    assert kriging._compute_lag_bins(weeks_df, 100.0) == pytest.approx(
        np.column_stack([bins.size(), bins.mean()])
    )


def test_kriging_with_shared_weights_matches_per_hour_estimates(spark, monkeypatch):
    levels_df = make_levels_df(spark, make_irregular_levels())
    terrain_df = spark.sql(
        "SELECT 0 AS lat_index, explode(array(0, 7)) AS lon_index, 9D AS elevation"
    )
    model = kriging.SpatialModel(-0.001, 0.01, 0.3, 15.0, 45.0, lag_bins=9)
    batched_rows = collect_rows(kriging.krige(levels_df, terrain_df, model))
    monkeypatch.setattr(kriging, "_TILE_HOURS", 1)
    assert len(batched_rows) == 2 * 20
    assert_same_rows(
        collect_rows(kriging.krige(levels_df, terrain_df, model)), batched_rows
    )


def test_single_station_yields_surface_without_prediction_interval(spark, tmp_path):
    tables = {
        "readings": [reading("a", at("01 00:00"), 12)],
        "station_meta": [
            {"ord": 0, "station": "a", "latitude": 45.0, "longitude": 7.0}
        ],
    }
    surface_df = models.kriged_pm25_surface(spark, write_tables(tmp_path, tables))
    assert set(collect_rows(surface_df.selectExpr("round(pm25, 6)", "pm25_high"))) == {
        (12.0, None)
    }


def test_terrain_grid_prefers_surveyed_over_station_elevation(spark):
    station_rows = [{"lat": 45.0, "lon": 7.0, "elevation": 300.0}]
    positions_df = make_df(
        spark, station_rows, "lat double, lon double, elevation double"
    )
    cells = [
        {"latitude": 45.05, "longitude": 7.15, "elevation": 2000.0},
        {"latitude": 45.05},
    ]
    grid_df = kriging.build_terrain_grid(
        positions_df, make_df(spark, cells, "terrain_cells")
    )
    assert collect_rows(grid_df.where("round(elevation) != 300")) == [(450, 71, 2000.0)]


def test_standard_error_increases_with_distance_from_stations(spark, awkward_tables):
    surface = (
        models.kriged_pm25_surface(spark, awkward_tables)
        .where("lat_index < 800")
        .toPandas()
    )
    assert surface.notna().all(axis=None)
    assert not surface.duplicated(["hour_start", "lat_index", "lon_index"]).any()
    assert surface.pm25.between(surface.pm25_low, surface.pm25_high).all()
    errors = surface.groupby(["lat_index", "lon_index"]).log_standard_error.mean()
    assert errors[450, -1100] < errors[448, -1100] < math.inf
