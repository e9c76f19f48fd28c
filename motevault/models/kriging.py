"""Hourly PM2.5 maps with uncertainty estimates, using regression kriging.

Log PM2.5 is modelled as an elevation trend plus a field whose correlation decays exponentially
with distance. Stations are first averaged per grid cell, so every station contributes while the
size of each kriging system is bounded by the grid rather than by network density. Each cell is then
estimated from all occupied cells within the search radius. Tiles only partition the work.

Levels are shuffled to tiles as one row per cell and week, and are paired only inside tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import SECONDS_PER_HOUR, epoch_hour
from motevault.functions.geo import EARTH_RADIUS_KM
from motevault.operators.network import NEIGHBOUR_KM
from motevault.operators.spatial import (
    CELLS_PER_DEGREE,
    GRID_CELL,
    SITE,
    find_grid_cells_within_radius,
    inverse_distance_mean,
    join_within_radius,
)
from motevault.scratch import materialize, release_tables
from motevault.session import get_task_count

# The search radius is the distance at which the correlation decays to 5%. The minimum ensures
# that a grid cell's radius covers the cell of any station that caused it to be mapped.
LEAST_SEARCH_KM = 35.0
_RANGES_TO_FADE = 3

_TILE_HOURS = 168
_TILE = ["tile_row", "tile_column", "week"]
_HOURLY = ("stations", "level", "elevation", *SITE)
_CELLS_AROUND_EARTH = 360 * CELLS_PER_DEGREE
# Pad the Spark-side prefilter so that rounding cannot drop a cell before the exact distance check.
_TILE_SLACK_KM = 0.01
# Hours are solved in batches of roughly this many matrix entries.
_BATCH_ENTRIES = 250_000

_FIRST_REACH_KM = 100.0
_LAG_BIN_KM = 3
# Block side length in cells. A task compares one week of data for a pair of blocks.
_LAG_BLOCK_CELLS = 40
_LAG_SUMS = ("pairs", "distance", "change_squared", "change_by_climb", "climb_squared")
_CANDIDATE_RANGES_KM = np.geomspace(2, 200, 25)
_LEAST_VARIANCE = 1e-4
_VARIOGRAM_PARAMETERS = 3

# Z-score that makes [pm25_low, pm25_high] a nominal 90% prediction interval for a station reading.
_INTERVAL_DEVIATIONS = 1.645

_ESTIMATES = "hour bigint, lat_index int, lon_index int, station_count bigint, level double, error double"


@dataclass(frozen=True)
class SpatialModel:
    """The trend of log PM2.5 per metre of elevation, and the variogram of its residuals.

    ``lag_bins`` is the number of non-empty distance bins in the empirical variogram.
    """

    elevation_slope: float
    nugget: float
    sill: float
    range_km: float
    search_km: float
    lag_bins: int

    def covariance(self, distances_km: np.ndarray) -> np.ndarray:
        return self.sill * np.exp(-distances_km / self.range_km)


def compute_cell_levels(hourly: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute mean log PM2.5 (``level``) and mean station position per occupied cell and hour."""
    return (
        hourly.join(_with_grid_cell(positions), "station")
        .groupBy(*GRID_CELL, epoch_hour("hour_start").alias("hour"))
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("avg(log1p(pm25)) AS level"),
            *(F.expr(f"avg({name}) AS {name}") for name in (*SITE, "elevation")),
        )
    )


def fit_spatial_model(levels: DataFrame) -> SpatialModel:
    """Estimate the trend and variogram from differences between cells in the same hour.

    The fit uses all pairs that could share a kriging system: those within twice the search radius.
    That radius depends on the fit, so the maximum lag is doubled until it covers those pairs.
    """
    cell_weeks = materialize(_pack_weeks(levels))
    max_lag_km = _FIRST_REACH_KM
    while (
        2
        * (model := _fit_variogram(_compute_lag_bins(cell_weeks, max_lag_km))).search_km
        > max_lag_km
    ):
        max_lag_km *= 2
    release_tables(cell_weeks)
    return model


def _fit_variogram(lags: np.ndarray) -> SpatialModel:
    pair_counts, distance, level_diff_sq, cross_term, elev_diff_sq = lags.T
    slope = (
        pair_counts @ cross_term / (pair_counts @ elev_diff_sq)
        if elev_diff_sq.any()
        else 0.0
    )
    semivariance = (
        level_diff_sq - 2 * slope * cross_term + slope**2 * elev_diff_sq
    ) / 2

    def fit_for_range(range_km: float) -> tuple[float, SpatialModel]:
        design = np.column_stack(
            [np.ones_like(distance), 1 - np.exp(-distance / range_km)]
        )
        weights = np.sqrt(pair_counts)
        coefs = np.linalg.lstsq(design * weights[:, None], semivariance * weights)[0]
        coefs = np.maximum(coefs, _LEAST_VARIANCE)
        loss = pair_counts @ (design @ coefs - semivariance) ** 2
        search_km = max(_RANGES_TO_FADE * range_km, LEAST_SEARCH_KM)
        return loss, SpatialModel(
            float(slope), *coefs.tolist(), range_km, search_km, len(lags)
        )

    return min(
        map(fit_for_range, _CANDIDATE_RANGES_KM.tolist()),
        key=lambda candidate: candidate[0],
    )[1]


def build_terrain_grid(
    positions: DataFrame, terrain_cells: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return the grid cells within ``radius_km`` of any station, with their ``elevation``.

    Elevations missing from ``terrain_cells`` are interpolated from station elevations.
    """
    sites = positions.groupBy(*SITE).agg(
        F.expr("nullif(count(elevation), 0) AS stations"),
        F.expr("avg(elevation) AS elevation"),
    )
    terrain = terrain_cells.selectExpr(
        "latitude AS lat", "longitude AS lon", "elevation"
    )
    terrain_by_cell = _with_grid_cell(
        terrain.filter("abs(lat) <= 90 AND abs(lon) <= 180")
    ).groupBy(*GRID_CELL)
    return (
        find_grid_cells_within_radius(sites, radius_km)
        .groupBy(*GRID_CELL)
        .agg(inverse_distance_mean("elevation").alias("interpolated"))
        .join(terrain_by_cell.agg(F.expr("avg(elevation) AS known")), GRID_CELL, "left")
        .selectExpr(*GRID_CELL, "coalesce(known, interpolated) AS elevation")
    )


def krige(
    levels: DataFrame, terrain: DataFrame, model: SpatialModel, tile_cells: int = 5
) -> DataFrame:
    """Estimate PM2.5 and its 90% interval for each ``terrain`` cell and hour with data in range.

    The interval is null if there are too few lag bins to determine a variogram. A task solves one
    week of ``tile_cells`` by ``tile_cells`` cells at a time; tile size does not affect the results.
    """
    tile_exprs = [
        f"floor({index} / {tile_cells}) AS {name}"
        for index, name in zip(GRID_CELL, _TILE)
    ]
    cell_weeks = materialize(_pack_weeks(levels))
    nearby_cells = find_grid_cells_within_radius(
        _get_occupied_cells(cell_weeks), model.search_km + _TILE_SLACK_KM
    )
    candidate_tiles = nearby_cells.selectExpr("cell.*", *tile_exprs).distinct()
    tiles = materialize(
        candidate_tiles.join(terrain.selectExpr(*tile_exprs), _TILE[:2], "left_semi")
    )
    sources = cell_weeks.join(tiles, GRID_CELL)
    targets = materialize(
        terrain.selectExpr("*", *tile_exprs).join(
            sources.select(*_TILE).distinct(), _TILE[:2]
        )
    )
    num_partitions = get_task_count(levels.sparkSession)
    by_tile = [
        df.repartition(num_partitions, *_TILE).groupBy(*_TILE)
        for df in (sources, targets)
    ]
    estimates = (
        by_tile[0]
        .cogroup(by_tile[1])
        .applyInArrow(
            lambda tile_sources, tile_targets: _krige_tile(
                tile_sources, tile_targets, model
            ),
            _ESTIMATES,
        )
    )
    uncertainty = {
        "pm25_low": f"greatest(expm1(level - {_INTERVAL_DEVIATIONS} * error), 0)",
        "pm25_high": f"greatest(expm1(level + {_INTERVAL_DEVIATIONS} * error), 0)",
        "log_standard_error": "error",
    }
    has_enough_lags = model.lag_bins >= _VARIOGRAM_PARAMETERS
    return estimates.selectExpr(
        f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS hour_start",
        *GRID_CELL,
        "station_count",
        "greatest(expm1(level), 0) AS pm25",
        *(
            f"if({has_enough_lags}, {sql}, NULL) AS {name}"
            for name, sql in uncertainty.items()
        ),
    )


def _with_grid_cell(points: DataFrame) -> DataFrame:
    scale = CELLS_PER_DEGREE
    lon_offset = _CELLS_AROUND_EARTH // 2
    return points.selectExpr(
        "*",
        f"int(least(floor(lat * {scale}), {90 * scale - 1})) AS lat_index",
        f"int(pmod(floor(lon * {scale}) + {lon_offset}, {2 * lon_offset}) - {lon_offset}) AS lon_index",
    )


def _get_occupied_cells(levels: DataFrame) -> DataFrame:
    """Return each distinct ``cell`` in ``levels`` with the coordinates of its centre."""
    centre_exprs = (
        f"({i} + 0.5D) / {CELLS_PER_DEGREE} AS {axis}"
        for i, axis in zip(GRID_CELL, SITE)
    )
    return (
        levels.select(*GRID_CELL)
        .distinct()
        .selectExpr("struct(*) AS cell", *centre_exprs)
    )


def _pack_weeks(levels: DataFrame) -> DataFrame:
    """Aggregate to one row per cell and ``week``, with hours and values as parallel arrays."""
    columns = ("hour", *_HOURLY)
    return (
        levels.groupBy(*GRID_CELL, F.expr(f"floor(hour / {_TILE_HOURS}) AS week"))
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("hours"))
        .selectExpr(
            *GRID_CELL, "week", *(f"hours.{name} AS {name}" for name in columns)
        )
    )


def _unpack_week(cells: pa.Table) -> tuple[np.ndarray, ...]:
    """Unpack cells into hours, station counts, levels, elevations and Cartesian points.

    All but the hours are indexed by (hour, cell). The station count is zero where there is no level.
    """
    hours, hour_idx = np.unique(
        pc.list_flatten(cells["hour"]).to_numpy(), return_inverse=True
    )
    cell_idx = np.repeat(
        np.arange(len(cells)), pc.list_value_length(cells["hour"]).to_numpy()
    )

    def to_dense(name: str) -> np.ndarray:
        matrix = np.zeros((len(hours), len(cells)))
        matrix[hour_idx, cell_idx] = pc.list_flatten(cells[name]).to_numpy()
        return matrix

    station_counts, levels, elevations, lat, lon = map(to_dense, _HOURLY)
    return hours, station_counts, levels, elevations, _to_cartesian_km(lat, lon)


def _compute_lag_bins(cell_weeks: DataFrame, max_lag_km: float) -> np.ndarray:
    """Return the pair count and mean differences for each distance bin up to ``max_lag_km``.

    Each cell is replicated once per block that has a cell in range; only aggregates are collected.
    """
    block_id = F.concat_ws(
        ":", *(F.expr(f"floor(cell.{i} / {_LAG_BLOCK_CELLS})") for i in GRID_CELL)
    )
    cells = materialize(_get_occupied_cells(cell_weeks).withColumn("block", block_id))
    neighbours = cells.selectExpr(*SITE, "block AS near_block")
    block_pairs = (
        join_within_radius(cells, neighbours, max_lag_km + _TILE_SLACK_KM)
        .selectExpr(
            "cell.*",
            "least(block, near_block) AS first_block",
            "greatest(block, near_block) AS second_block",
            "block <= near_block AS in_first",
            "block >= near_block AS in_second",
        )
        .distinct()
    )
    group_keys = ["first_block", "second_block", "week"]
    sums_schema = ", ".join(f"{name} double" for name in _LAG_SUMS)
    bins = (
        cell_weeks.join(block_pairs, GRID_CELL)
        .repartition(get_task_count(cell_weeks.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(
            lambda group: _sum_lags(group, max_lag_km), f"lag bigint, {sums_schema}"
        )
        .groupBy("lag")
        .agg(F.sum("pairs"), *(F.sum(name) / F.sum("pairs") for name in _LAG_SUMS[1:]))
        .collect()
    )
    release_tables(cells)
    return np.array([row[1:] for row in sorted(bins)], float).reshape(
        -1, len(_LAG_SUMS)
    )


def _sum_lags(cells: pa.Table, max_lag_km: float) -> pa.Table:
    """Sum statistics per ``lag`` over all hours, for pairs with one cell in each of two blocks."""
    station_counts, levels, elevations, points = (
        np.ascontiguousarray(np.swapaxes(values, 0, 1))
        for values in _unpack_week(cells)[1:]
    )
    centres = _cell_centres_km(cells)
    has_data = station_counts > 0
    unpaired = cells["in_second"].to_numpy().copy()
    sums = np.zeros((len(_LAG_SUMS), int(np.pi * EARTH_RADIUS_KM / _LAG_BIN_KM) + 1))
    for cell in np.flatnonzero(cells["in_first"].to_numpy()):
        unpaired[cell] = False
        neighbours = np.flatnonzero(
            unpaired & (_great_circle_km(centres - centres[cell]) <= max_lag_km)
        )
        both_have_data = has_data[neighbours] & has_data[cell]
        distance = _great_circle_km(points[neighbours] - points[cell])[both_have_data]
        level_diff = (levels[neighbours] - levels[cell])[both_have_data]
        elev_diff = np.nan_to_num(
            (elevations[neighbours] - elevations[cell])[both_have_data]
        )
        lag = (distance / _LAG_BIN_KM).astype(np.int64)
        for total, terms in zip(
            sums, (None, distance, level_diff**2, level_diff * elev_diff, elev_diff**2)
        ):
            bin_sums = np.bincount(lag, terms)
            total[: len(bin_sums)] += bin_sums
    lags = np.flatnonzero(sums[0])
    return pa.table({"lag": lags, **dict(zip(_LAG_SUMS, sums[:, lags], strict=True))})


def _great_circle_km(offsets: np.ndarray) -> np.ndarray:
    """Convert Cartesian ``offsets`` between surface points to great-circle distances."""
    chords = np.sqrt(np.einsum("...i,...i", offsets, offsets))
    return (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
    )


def _to_cartesian_km(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    unit_vector = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_KM * np.stack(unit_vector, axis=-1)


def _cell_centres_km(cells: pa.Table) -> np.ndarray:
    return _to_cartesian_km(
        *((cells[index].to_numpy() + 0.5) / CELLS_PER_DEGREE for index in GRID_CELL)
    )


def _chord_distances_km(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared = 2 * (EARTH_RADIUS_KM**2 - points @ np.swapaxes(other_points, -1, -2))
    return np.sqrt(np.maximum(squared, 0))


def _krige_tile(sources: pa.Table, targets: pa.Table, model: SpatialModel) -> pa.Table:
    """Unpack source levels by hour and cell, and estimate each target cell from nearby sources."""
    if not len(targets):
        return pa.table({})
    sources = sources.sort_by([(index, "ascending") for index in GRID_CELL])
    hours, station_counts, levels, elevations, points = _unpack_week(sources)
    source_centres = _cell_centres_km(sources)
    has_data = station_counts > 0
    has_changed = np.ones_like(has_data)
    has_changed[1:] = (has_data[1:] != has_data[:-1]) | (points[1:] != points[:-1]).any(
        axis=2
    )

    def estimate_cell(cell: dict, centre: np.ndarray) -> pa.Table:
        in_radius = np.linalg.norm(source_centres - centre, axis=1) <= model.search_km
        is_covered = has_data[:, in_radius].any(axis=1)
        # Weights depend only on the positions with data, so reuse them until those change.
        needs_solve = is_covered & has_changed[:, in_radius].any(axis=1)
        data_idx = np.ix_(is_covered, in_radius)
        solve_idx = np.ix_(needs_solve, in_radius)
        solution = _weights(points[solve_idx], has_data[solve_idx], centre, model)
        weights, variance = (
            values[np.cumsum(needs_solve[is_covered]) - 1] for values in solution
        )
        # Adjust each level to the target cell's elevation, unless either elevation is missing.
        elev_diff = np.nan_to_num(
            np.array(cell["elevation"], float) - elevations[data_idx]
        )
        return pa.table(
            {
                "hour": hours[is_covered],
                **{
                    index: np.full(is_covered.sum(), cell[index], np.int32)
                    for index in GRID_CELL
                },
                "station_count": station_counts[data_idx].sum(axis=1).astype(np.int64),
                "level": (
                    weights * (levels[data_idx] + model.elevation_slope * elev_diff)
                ).sum(axis=1),
                "error": np.sqrt(variance),
            }
        )

    return pa.concat_tables(
        map(estimate_cell, targets.to_pylist(), _cell_centres_km(targets))
    )


def _weights(
    points: np.ndarray, has_data: np.ndarray, target: np.ndarray, model: SpatialModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ordinary kriging weights and variance at ``target`` for each hour.

    Points with no data in an hour are masked out of the covariances, so they get zero weight.
    """
    weights = np.empty(has_data.shape)
    variance = np.empty(len(has_data))
    batch_size = 1 + _BATCH_ENTRIES // max(has_data.shape[1], 1) ** 2
    for start in range(0, len(has_data), batch_size):
        batch = slice(start, start + batch_size)
        weights[batch], variance[batch] = _solve_kriging_by_hour(
            points[batch], has_data[batch], target, model
        )
    return weights, variance


def _solve_kriging_by_hour(
    points: np.ndarray, has_data: np.ndarray, target: np.ndarray, model: SpatialModel
) -> tuple[np.ndarray, np.ndarray]:
    source_cov = (
        model.covariance(_chord_distances_km(points, points))
        * has_data[:, None]
        * has_data[:, :, None]
    )
    target_cov = model.covariance(np.linalg.norm(points - target, axis=2)) * has_data
    solution = np.linalg.solve(
        source_cov + model.nugget * np.eye(has_data.shape[1]),
        np.stack([has_data, target_cov], axis=2),
    )
    # Assign the weight remaining after simple kriging to the hour's estimated mean.
    mean_weights = solution[:, :, 0]
    simple_weights = solution[:, :, 1]
    remaining_weight = 1 - simple_weights.sum(axis=1)
    mean_precision = mean_weights.sum(axis=1)
    variance = model.sill + model.nugget - (simple_weights * target_cov).sum(axis=1)
    return (
        simple_weights + mean_weights * (remaining_weight / mean_precision)[:, None],
        variance + remaining_weight**2 / mean_precision,
    )
