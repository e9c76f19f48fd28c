"""Cross-station analyses: rankings, neighbours, maps and regional smoke events.

Neighbours are distinct stations with valid positions at most ``radius_km`` apart.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import HOURS_PER_DAY, SECONDS_PER_HOUR
from motevault.functions.geo import cube_id, neighbour_cube_offsets, distance_km
from motevault.functions.measures import round_for_comparison, has_variance
from motevault.operators import spatial
from motevault.operators.air_quality import filter_exceedance_hours
from motevault.operators.averages import (
    STATION_HOUR,
    pack_daily_arrays,
    filter_valid_references,
)
from motevault.operators.graph import find_connected_components
from motevault.operators.manifest import enrich_stations
from motevault.operators.ranking import (
    first_per_key,
    compute_order_statistics,
    top_n_per_key,
)
from motevault.operators.spatial import (
    GRID_CELL,
    NEAR_SITE,
    SITE,
    with_near_prefix,
    join_within_radius,
)
from motevault.scratch import materialize, materialize_with_count, get_scratch_path
from motevault.session import get_task_count
from motevault.sources.tables import empty_table

NEIGHBOUR_KM = 25.0

# A station is suspect if its deviation from the neighbour median exceeds both thresholds
# (µg/m³, fraction of the median).
_SUSPECT_ABS_THRESHOLD = 10
_SUSPECT_REL_THRESHOLD = 0.5

# Maximum number of stations whose values for one day are packed into a single row (about 1 MB).
MAX_PACKED_POOL = 5000

_SITE_HOUR = [*SITE, "hour_start"]
_HOUR_START = f"timestamp_seconds((day * {HOURS_PER_DAY} + hour) * {SECONDS_PER_HOUR})"
_REACHED_SITES_SCHEMA = "lat double, lon double, anchor string, hops int"
_MEDIAN_RANKS = {
    "lower": "total_rows div 2",
    "after_lower": "total_rows div 2 + 1",
    "upper": "(total_rows + 1) div 2",
    "after_upper": "(total_rows + 1) div 2 + 1",
}

# Diagonal of a unit cube, sqrt(3), rounded up.
_CUBE_DIAGONAL = 1.75


def rank_worst_stations(
    daily: DataFrame, station_meta: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` stations by PM2.5 per day, with the number of reporting stations."""
    daily = materialize(daily)
    station_counts = daily.groupBy("sample_day").agg(
        F.expr("count(*) AS station_count")
    )
    worst = top_n_per_key(
        daily, ["sample_day"], [round_for_comparison("pm25").desc(), "station"], n
    )
    return enrich_stations(
        worst.join(station_counts, "sample_day"), station_meta
    ).select("sample_day", "place", "station", "name", "pm25", "station_count")


def nearest_stations(
    positions: DataFrame, inventory: DataFrame, k: int = 3
) -> DataFrame:
    """Find each located station's ``k`` nearest other archived stations, at any distance."""
    positions = materialize(positions.select("station", *SITE))
    # Fetch one extra candidate per site, since the results may include the station itself.
    candidate_count = k + 1
    archived = positions.join(inventory, "station", "left_semi")
    candidates = materialize(
        top_n_per_key(archived, SITE, ["station"], candidate_count).selectExpr(
            "station AS neighbour", *SITE
        )
    )
    matches = spatial.find_nearest_candidates(
        positions.select(*SITE).distinct(), candidates, candidate_count
    )
    order_by = [round_for_comparison("distance_km"), "neighbour"]
    site_nearest = top_n_per_key(
        matches.withColumn("distance_km", distance_km()),
        SITE,
        order_by,
        candidate_count,
    )
    neighbours = positions.join(site_nearest, SITE).filter("neighbour != station")
    return top_n_per_key(neighbours, ["station"], order_by, k).select(
        "station", "place", "neighbour", "distance_km"
    )


def neighbour_check(
    hourly: DataFrame,
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_neighbours: int = 3,
    max_packed_pool: int = MAX_PACKED_POOL,
) -> DataFrame:
    """Compare each station-hour with the median of its neighbours' values.

    All stations at a site share one pool of values, including their own. Removing a value shifts
    higher ranks down by one, so four middle values give every station's leave-one-out median.
    """
    # Repartition by station so that the packing and the join share one shuffle.
    packed = pack_daily_arrays(hourly.repartition("station"))
    station_days = materialize(
        packed.join(positions.select("station", *SITE), "station")
    )
    median_sql = "(if(lower < pm25, lower, after_lower) + if(upper < pm25, upper, after_upper)) / 2"
    deviation = round_for_comparison(F.expr("abs(pm25 - neighbour_median)"))
    tolerance = round_for_comparison(F.col("neighbour_median") * _SUSPECT_REL_THRESHOLD)
    return (
        _with_pool_median_stats(station_days, radius_km, max_packed_pool)
        .filter(f"total_rows > {min_neighbours}")
        .selectExpr(
            *STATION_HOUR,
            "pm25",
            "total_rows - 1 AS neighbour_count",
            f"{median_sql} AS neighbour_median",
        )
        .withColumn(
            "suspect", (deviation > _SUSPECT_ABS_THRESHOLD) & (deviation > tolerance)
        )
    )


def interpolate_pm25_grid(
    daily: DataFrame, positions: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Interpolate daily PM2.5 onto the map grid using inverse squared distance weighting."""
    positions = materialize(positions.select("station", *SITE))
    site_days = (
        daily.join(positions, "station")
        .groupBy(*SITE, "sample_day")
        .agg(F.expr("count(*) AS stations"), F.expr("avg(pm25) AS pm25"))
    )
    cells = materialize(
        spatial.find_grid_cells_within_radius(
            positions.select(*SITE).distinct(), radius_km
        )
    )
    return (
        site_days.join(cells, SITE)
        .groupBy("sample_day", *GRID_CELL)
        .agg(
            F.expr("sum(stations) AS station_count"),
            spatial.inverse_distance_mean("pm25").alias("pm25"),
        )
    )


def compute_lag_correlation(
    hourly: DataFrame,
    positions: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    max_lag: int = 3,
    min_hours: int = 48,
) -> DataFrame:
    """Find the lag of station b behind station a that maximizes correlation per neighbour pair.

    Series are joined as one array per station-day, padded with ``max_lag`` hours on each side.
    Hours and lags are exploded only after the join and feed directly into a partial aggregate.
    """
    series = materialize(pack_daily_arrays(hourly, max_lag))
    stations = materialize(
        positions.join(series, "station", "left_semi").select("station", *SITE)
    )
    pairs = materialize(
        join_within_radius(
            stations.toDF("station_a", *SITE),
            stations.toDF("station_b", *SITE),
            radius_km,
        )
        .filter("station_a < station_b")
        .select("station_a", "station_b")
    )
    correlations = (
        pairs.repartition(get_task_count(hourly.sparkSession), "station_a", "station_b")
        .join(series.toDF("station_a", "day", "hours_a"), "station_a")
        .join(series.toDF("station_b", "day", "hours_b"), ["station_b", "day"])
        .selectExpr(
            "*",
            f"posexplode(slice(hours_a, {max_lag + 1}, {HOURS_PER_DAY})) AS (slot, a)",
        )
        .filter("a IS NOT NULL")
        .selectExpr(
            "*",
            f"posexplode(slice(hours_b, slot + 1, {2 * max_lag + 1})) AS (shift, b)",
        )
        .filter("b IS NOT NULL")
        .groupBy("station_a", "station_b", F.expr(f"shift - {max_lag} AS lag_hours"))
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS correlation"
            ),
            (has_variance("a") & has_variance("b")).alias("both_vary"),
        )
        .filter(f"both_vary AND hour_count >= {min_hours}")
        .drop("both_vary")
    )
    return first_per_key(
        correlations,
        ["station_a", "station_b"],
        [round_for_comparison("correlation").desc(), "lag_hours"],
    )


def cluster_smoke_events(
    hourly: DataFrame, positions: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Cluster exceedance station-hours connected through neighbours and adjacent hours.

    Stations are bucketed into *zones* small enough that all stations in a zone are neighbours; a
    station without a position gets its own zone. A *run* of consecutive exceedance hours in a zone
    is already connected, so connected components are computed on the much smaller graph of runs.
    """
    side_km = radius_km / _CUBE_DIAGONAL
    exceedances = materialize(
        filter_exceedance_hours(hourly)
        .join(positions.select("station", *SITE), "station", "left")
        .withColumn("cube", cube_id(side_km))
        .withColumn("zone", F.expr("coalesce('cube ' || cube, 'station ' || station)"))
    )
    zone_runs = (
        exceedances.select("zone", "hour")
        .distinct()
        .selectExpr(
            "*", "hour - row_number() OVER (PARTITION BY zone ORDER BY hour) AS run"
        )
        .selectExpr("zone", "hour", "concat(run, ' ', zone) AS node")
    )
    exceedances = materialize(exceedances.join(zone_runs, ["zone", "hour"]))
    return (
        exceedances.join(
            find_connected_components(
                _build_cross_zone_edges(exceedances, side_km, radius_km)
            ),
            "node",
            "left",
        )
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            F.expr("min(hour_start) AS first_hour"),
            F.expr("min(struct(hour, station)).station AS first_station"),
            F.expr("max(hour_start) AS last_hour"),
            F.expr("count(DISTINCT station) AS station_count"),
            F.expr("count(*) AS station_hours"),
            F.expr("max(pm25) AS peak_pm25"),
        )
        .drop("event")
    )


def calibration_chain(
    inventory: DataFrame,
    positions: DataFrame,
    monitor_hours: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Compute the minimum neighbour ``hops`` from each archived station to a reference instrument.

    Uses a multi-source breadth-first search. Each iteration joins the frontier with the unvisited
    sites and writes only the newly visited sites, so neighbour pairs are never materialized.
    """
    spark = inventory.sparkSession
    anchors = filter_valid_references(monitor_hours).selectExpr(
        "station", "station AS own_anchor"
    )
    stations = materialize(
        inventory.select("station")
        .distinct()
        .join(positions.select("station", *SITE), "station", "left")
        .join(anchors.distinct(), "station", "left")
    )
    located = stations.filter("lat IS NOT NULL")
    frontier = (
        located.filter("own_anchor IS NOT NULL")
        .groupBy(*SITE)
        .agg(F.expr("min(own_anchor) AS anchor"))
    )
    sites = materialize(located.filter("own_anchor IS NULL").select(*SITE).distinct())

    visited_path = get_scratch_path(spark, "reached")
    visited = empty_table(spark, _REACHED_SITES_SCHEMA)
    for hops in itertools.count(1):
        unvisited = sites.join(visited, SITE, "left_anti")
        next_frontier = (
            join_within_radius(frontier, unvisited, radius_km)
            .groupBy(*NEAR_SITE)
            .agg(F.min("anchor"))
        )
        next_frontier.toDF(*SITE, "anchor").write.parquet(f"{visited_path}/hops={hops}")
        visited = spark.read.schema(_REACHED_SITES_SCHEMA).parquet(visited_path)
        frontier = visited.filter(F.col("hops") == hops)
        if frontier.isEmpty():
            break

    return stations.join(visited, SITE, "left").selectExpr(
        "station",
        "if(own_anchor IS NULL, hops, 0) AS hops",
        "coalesce(own_anchor, anchor) AS anchor",
    )


def _with_pool_median_stats(
    station_days: DataFrame, radius_km: float, max_packed_pool: int
) -> DataFrame:
    """Return each station-hour with the size and middle values of its pool within the radius.

    Small pools are packed into one row per day. Oversized pools are ranked across multiple tasks.
    """
    stations = station_days.select("station", *SITE).distinct()
    sites = materialize(stations.groupBy(*SITE).agg(F.expr("count(*) AS stations")))
    is_oversized = F.expr(
        f"sum(stations) OVER (PARTITION BY lat, lon) > {max_packed_pool}"
    )
    site_pairs, oversized_count = materialize_with_count(
        join_within_radius(sites.select(*SITE), sites, radius_km).withColumn(
            "is_crowded", is_oversized
        ),
        where=F.col("is_crowded"),
    )
    packed_stats = _compute_packed_pool_stats(
        station_days, site_pairs.filter("NOT is_crowded")
    )
    if not oversized_count:
        return packed_stats
    return packed_stats.unionByName(
        _compute_ranked_pool_stats(station_days, site_pairs.filter("is_crowded"))
    )


def _compute_packed_pool_stats(
    station_days: DataFrame, site_pairs: DataFrame
) -> DataFrame:
    """Compute pool statistics from arrays, keeping each site's own station IDs to avoid a join."""
    pools_sql = f"""transform(
        sequence(0, {HOURS_PER_DAY - 1}),
        hour -> sort_array(array_compact(transform(members, member -> member.hours[hour]))))"""
    own_station_sql = "if(lat = near_lat AND lon = near_lon, station, NULL)"
    return (
        with_near_prefix(station_days)
        .join(site_pairs, NEAR_SITE)
        .selectExpr(*SITE, "day", f"{own_station_sql} AS station", "hours")
        .repartition(get_task_count(station_days.sparkSession), *SITE, "day")
        .groupBy(*SITE, "day")
        .agg(F.expr("collect_list(struct(station, hours)) AS members"))
        .withColumn(
            "own", F.expr("filter(members, member -> member.station IS NOT NULL)")
        )
        .selectExpr("day", "own", f"posexplode({pools_sql}) AS (hour, pool)")
        .selectExpr(
            "* EXCEPT (pool)",
            "bigint(size(pool)) AS total_rows",
            *(
                f"get(pool, int({rank}) - 1) AS {name}"
                for name, rank in _MEDIAN_RANKS.items()
            ),
        )
        .selectExpr("* EXCEPT (own)", "inline(own)")
        .withColumns({"hour_start": F.expr(_HOUR_START), "pm25": F.expr("hours[hour]")})
        .filter("pm25 IS NOT NULL")
        .drop("day", "hour", "hours")
    )


def _compute_ranked_pool_stats(
    station_days: DataFrame, site_pairs: DataFrame
) -> DataFrame:
    hourly = (
        station_days.selectExpr("*", "posexplode(hours) AS (hour, pm25)")
        .filter("pm25 IS NOT NULL")
        .selectExpr("station", *SITE, f"{_HOUR_START} AS hour_start", "pm25")
    )
    pooled = site_pairs.join(with_near_prefix(hourly), NEAR_SITE)
    median_stats = compute_order_statistics(pooled, _SITE_HOUR, "pm25", _MEDIAN_RANKS)
    return hourly.join(median_stats, _SITE_HOUR).drop(*SITE)


def _build_cross_zone_edges(
    exceedances: DataFrame, side_km: float, radius_km: float
) -> DataFrame:
    """Build edges between exceedance runs in different zones.

    One neighbour pair is enough to connect two runs, so both spatial joins are semi joins, which
    stop at the first match and yield at most one row per station-hour and nearby run.
    """
    located = exceedances.filter("cube IS NOT NULL")
    candidates = with_near_prefix(located).selectExpr(
        *NEAR_SITE, "cube AS near_cube", "hour AS near_hour"
    )
    within_radius = (F.col("cube") == F.col("near_cube")) & (distance_km() <= radius_km)

    nearby_cubes = materialize(
        located.select(*SITE, "cube")
        .distinct()
        .withColumn("offset", neighbour_cube_offsets(side_km, radius_km))
        .filter("offset > 0")
        .selectExpr(*SITE, "cube + offset AS cube")
        .join(candidates.drop("near_hour").distinct(), within_radius, "left_semi")
    )
    targets = located.selectExpr("cube", "hour", "node AS target").distinct()
    return (
        located.selectExpr(*SITE, "node AS source", "hour")
        .join(nearby_cubes, SITE)
        .withColumn("hour", F.expr("explode(sequence(hour - 1, hour + 1))"))
        .join(
            candidates,
            within_radius & (F.col("hour") == F.col("near_hour")),
            "left_semi",
        )
        .join(targets, ["cube", "hour"])
        .select("source", "target")
    )
