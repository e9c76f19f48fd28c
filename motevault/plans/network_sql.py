"""DuckDB SQL equivalents of the plans in `motevault.plans.network`."""

from motevault.plans.shared_sql import (
    INVENTORY_CTE,
    METADATA_CTE,
    PM25_CTE,
    distance_km,
    query,
)

_NEIGHBOURS_CTE = f"""{METADATA_CTE},
    distances AS (
        SELECT own.station, other.station AS neighbour, {distance_km("own", "other")} AS distance_km
        FROM positions own JOIN positions other ON own.station != other.station
    ),
    neighbours AS (SELECT station, neighbour FROM distances WHERE distance_km <= 25)"""

WORST_STATIONS_DAILY = query(
    PM25_CTE,
    METADATA_CTE,
    """
    SELECT sample_day,
           (row_number() OVER (PARTITION BY sample_day ORDER BY round(pm25, 6) DESC, station))::INT
               AS place,
           station, coalesce(nullif(name, ''), station) AS name, pm25,
           count(*) OVER (PARTITION BY sample_day) AS station_count
    FROM daily LEFT JOIN metadata USING (station) QUALIFY place <= 10""",
)

NEAREST_STATIONS = query(
    _NEIGHBOURS_CTE,
    INVENTORY_CTE,
    """
    SELECT station,
           (row_number() OVER (PARTITION BY station ORDER BY round(distance_km, 6), neighbour))::INT
               AS place,
           neighbour, distance_km
    FROM distances WHERE neighbour IN (SELECT station FROM archived) QUALIFY place <= 3""",
)

NEIGHBOUR_CHECK = query(
    PM25_CTE,
    _NEIGHBOURS_CTE,
    """
    SELECT *, round(abs(pm25 - neighbour_median), 6) > greatest(10, round(neighbour_median / 2, 6))
                  AS suspect
    FROM (
        SELECT own.*, count(*) AS neighbour_count, median(other.pm25) AS neighbour_median
        FROM hourly own JOIN neighbours USING (station)
        JOIN hourly other ON other.station = neighbour AND other.hour_start = own.hour_start
        GROUP BY ALL HAVING count(*) >= 3
    )""",
)

PM25_GRID_MAP = query(
    PM25_CTE,
    METADATA_CTE,
    f"""
    grid AS (
        SELECT *, (lat_index + 0.5::DOUBLE) / 10 AS lat, (lon_index + 0.5::DOUBLE) / 10 AS lon
        FROM (
            SELECT *, unnest(range(-1800, 1800))::INTEGER AS lon_index
            FROM (
                SELECT station, (round(lat * 10) + unnest(range(-4, 5)))::INTEGER AS lat_index
                FROM positions
            ) WHERE lat_index BETWEEN -900 AND 899
        )
    ),
    reach AS (
        SELECT station, lat_index, lon_index, {distance_km("positions", "grid")} AS distance_km
        FROM positions JOIN grid USING (station) WHERE distance_km <= 25
    )""",
    """
    SELECT sample_day, lat_index, lon_index, count(*) AS station_count,
           weighted_avg(pm25, 1 / greatest(distance_km, 1) ** 2) AS pm25
    FROM daily JOIN reach USING (station) GROUP BY ALL""",
)

NEIGHBOUR_LAG_CORRELATION = query(
    PM25_CTE,
    _NEIGHBOURS_CTE,
    """
    SELECT a.station AS station_a, b.station AS station_b, lag_hours, count(*) AS hour_count,
           corr(a.pm25, b.pm25) AS correlation
    FROM (SELECT *, unnest(range(-3, 4))::INTEGER AS lag_hours FROM hourly) a
    JOIN neighbours USING (station)
    JOIN hourly b ON b.station = neighbour AND b.hour_start = a.hour_start + to_hours(lag_hours)
    WHERE a.station < b.station
    GROUP BY a.station, b.station, lag_hours
    HAVING count(*) >= 48
        AND count(DISTINCT round(a.pm25, 6)) > 1 AND count(DISTINCT round(b.pm25, 6)) > 1
    QUALIFY row_number() OVER (
        PARTITION BY station_a, station_b ORDER BY round(correlation, 6) DESC, lag_hours
    ) = 1""",
)

SMOKE_EVENT_CLUSTERS = query(
    PM25_CTE,
    _NEIGHBOURS_CTE,
    """
    high AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY hour_start, station) AS node
        FROM hourly WHERE round(pm25, 6) > 35.4
    ),
    links AS MATERIALIZED (
        SELECT own.node, other.node AS linked
        FROM high own
        JOIN (FROM neighbours UNION SELECT station, station FROM high) USING (station)
        JOIN high other ON other.station = neighbour
            AND abs(date_diff('hour', own.hour_start, other.hour_start)) <= 1
    ),
    reached AS (
        SELECT node, node AS origin FROM high
        WHERE node NOT IN (SELECT node FROM links WHERE linked < node)
        UNION
        SELECT linked, origin FROM reached JOIN links USING (node) WHERE linked > origin
    )""",
    """
    SELECT min(hour_start) AS first_hour, arg_min(station, node) AS first_station,
           max(hour_start) AS last_hour, count(DISTINCT station) AS station_count,
           count(*) AS station_hours, max(pm25) AS peak_pm25
    FROM high JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node)
    GROUP BY origin""",
)

CALIBRATION_CHAIN = query(
    _NEIGHBOURS_CTE,
    INVENTORY_CTE,
    """
    walks AS (
        SELECT station, 0 AS hops, station AS anchor FROM windows
        WHERE station IN (SELECT station FROM monitor_hours WHERE reference_pm25 BETWEEN 0 AND 1000)
        UNION
        SELECT neighbour, hops + 1, anchor FROM walks JOIN neighbours USING (station)
        WHERE neighbour IN (SELECT station FROM windows) AND hops < (SELECT count(*) FROM windows)
    )""",
    """
    SELECT station, hops, anchor FROM windows LEFT JOIN walks USING (station)
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY hops, anchor) = 1""",
)
