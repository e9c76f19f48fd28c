"""DuckDB reference queries for the expected results of `motevault.plans.stations`."""

from motevault.plans.shared_sql import (
    MISSING_DAYS_CTE,
    RESPONSES_CTE,
    data_objects_sql,
    build_manifest_cte,
    query,
    utc_timestamp_sql,
)

_MANIFEST_CTE = f"{MISSING_DAYS_CTE}, {build_manifest_cte('archived')}"

PUBLISH_MANIFEST = query(_MANIFEST_CTE, "SELECT * FROM manifest")

STATION_COVERAGE = query(
    _MANIFEST_CTE,
    """
    SELECT id, name || ' (' || id || ')' || if(len(dates) = 0, ' — no data', '') AS label,
           len(dates) > 0 AS has_data, len(dates) AS day_count, list_min(dates) AS first_date,
           list_max(dates) AS last_date, default_start
    FROM manifest LEFT JOIN windows ON id = station""",
)

MAP_MARKERS = query(
    _MANIFEST_CTE,
    """
    SELECT id, lat, lon, name || ' (' || id || ')' AS title, len(dates) AS day_count,
           len(dates) = 0 AS no_data
    FROM manifest WHERE lat IS NOT NULL AND lon IS NOT NULL""",
)

NETWORK_BOUNDS = query(
    _MANIFEST_CTE,
    """
    SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
           count(*) AS station_count
    FROM manifest WHERE lat IS NOT NULL AND lon IS NOT NULL HAVING count(*) > 0""",
)

DEFAULT_STATION = query(
    _MANIFEST_CTE,
    """
    SELECT id, len(dates) > 0 AS has_data, default_start AS start_date, default_end AS end_date
    FROM manifest LEFT JOIN windows ON id = station ORDER BY has_data DESC, id LIMIT 1""",
)

ORPHAN_STATIONS = query(
    MISSING_DAYS_CTE,
    """
    SELECT station, count(DISTINCT date) AS day_count, min(date) AS first_date,
           max(date) AS last_date, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM data_objects ANTI JOIN records USING (station) GROUP BY station""",
)

ARCHIVE_GAP_RUNS = query(
    MISSING_DAYS_CTE,
    """
    gaps AS (
        SELECT station, min(date) AS gap_start, max(date) AS gap_end, count(*) AS day_count
        FROM (
            SELECT *, date - (row_number() OVER (PARTITION BY station ORDER BY date))::INT AS run
            FROM missing
        ) GROUP BY station, run
    )""",
    """
    SELECT gaps.*, CASE
        WHEN count(date) = 0 THEN 'never'
        WHEN min(date) > gap_start THEN 'leading'
        WHEN max(date) < gap_end THEN 'trailing'
        ELSE 'hole'
    END AS gap_kind
    FROM gaps LEFT JOIN archived USING (station)
    GROUP BY gaps.station, gap_start, gap_end, day_count""",
)

NETWORK_DAILY_AVAILABILITY = query(
    MISSING_DAYS_CTE,
    f"""
    SELECT date, count(DISTINCT claims.station) AS expected_count,
           count(DISTINCT claims.station) FILTER (object_key IS NOT NULL) AS archived_count,
           count(DISTINCT claims.station) FILTER ({utc_timestamp_sql("last_modified")} < date + 2)
               AS on_time_count,
           count(DISTINCT data_objects.station) FILTER (sensor IS NULL) AS unexpected_count,
           archived_count / nullif(expected_count, 0) AS availability
    FROM claims FULL JOIN data_objects USING (station, date) GROUP BY date""",
)

RECONCILE_ARCHIVE = query(
    MISSING_DAYS_CTE,
    f"""
    days AS (
        SELECT station, date, coalesce(objects, 0) AS object_count,
               coalesce(bytes, 0)::BIGINT AS total_bytes, coalesce(stored, 0) AS row_count,
               coalesce(files, 0) AS legacy_count, smallest
        FROM (
            SELECT station, date, count(*) AS objects, sum(size_bytes) AS bytes,
                   min(size_bytes) AS smallest
            FROM data_objects GROUP BY ALL
        )
        FULL JOIN (
            SELECT station, date, count(*) AS stored FROM readings GROUP BY ALL
        ) USING (station, date)
        FULL JOIN (
            SELECT station, date, count(*) AS files FROM ({data_objects_sql("legacy_files")})
            GROUP BY ALL
        ) USING (station, date)
    )""",
    """
    SELECT * EXCLUDE (smallest), CASE
        WHEN object_count = 0 THEN 'unlisted'
        WHEN row_count = 0 AND legacy_count = 0 THEN 'no_content'
        WHEN smallest = 0 THEN 'empty_object'
        WHEN object_count > 1 THEN 'several_objects'
        ELSE 'ok'
    END AS finding
    FROM days""",
)

SHADOWED_DEPLOYMENTS = query(
    MISSING_DAYS_CTE,
    RESPONSES_CTE,
    """
    days AS (
        SELECT covered.page_no, covered.record_no,
               (covered.page_no, covered.record_no) = (claims.page_no, claims.record_no) AS claimed,
               covered.sensor != claims.sensor AND archived.station IS NULL
                   AND own.verdict = 'ok' AND winner.verdict IS DISTINCT FROM 'ok' AS hidden
        FROM covered JOIN claims USING (station, date)
        LEFT JOIN archived USING (station, date)
        LEFT JOIN answers own ON own.sensor = covered.sensor AND own.date = covered.date
        LEFT JOIN answers winner ON winner.sensor = claims.sensor AND winner.date = covered.date
    )""",
    """
    SELECT page_no, record_no, station, sensor, deployment_date, count(claimed) AS covered_days,
           count(*) FILTER (claimed) AS claimed_days, count(*) FILTER (hidden) AS hidden_days
    FROM usable LEFT JOIN days USING (page_no, record_no) GROUP BY ALL""",
)

ATTRIBUTE_READINGS_TO_DEPLOYMENTS = query(
    MISSING_DAYS_CTE,
    """
    matched AS (
        SELECT filed.*, deployment_id, usable.sensor AS deployed_sensor,
               deployment_date AS valid_from
        FROM (SELECT station, date, sensor, count(*) AS row_count FROM readings GROUP BY ALL) filed
        LEFT JOIN usable ON usable.station = filed.station AND deployment_date <= date
        QUALIFY row_number() OVER (
            PARTITION BY filed.station, date, filed.sensor
            ORDER BY deployment_date DESC, page_no, record_no
        ) = 1
    )""",
    """
    SELECT *,
           (SELECT min(deployment_date) - 1 FROM usable
            WHERE usable.station = matched.station AND deployment_date > valid_from) AS valid_to,
           CASE WHEN deployed_sensor = sensor THEN 'match'
                WHEN deployed_sensor != sensor THEN 'other_sensor'
                WHEN station IN (SELECT station FROM usable) THEN 'before_start'
                ELSE 'unregistered' END AS finding
    FROM matched""",
)

SENSOR_TENURES = query(
    """
    days AS (SELECT station, sensor, date, count(*) AS row_count FROM readings GROUP BY ALL),
    places AS (SELECT sensor, date, list(station) AS stations FROM days GROUP BY ALL),
    stays AS (
        SELECT station, sensor, min(date) AS first_date, max(date) AS last_date,
               count(*) AS day_count, sum(row_count)::BIGINT AS row_count
        FROM (
            SELECT *, (
                SELECT count(*) FROM places
                WHERE sensor = days.sensor AND date < days.date AND station NOT IN stations
            ) AS days_away
            FROM days
        ) GROUP BY station, sensor, days_away
    )""",
    """
    SELECT *, CASE
        WHEN EXISTS (FROM days WHERE sensor = stays.sensor AND date > last_date) THEN 'moved'
        WHEN EXISTS (
            FROM stays AS successor
            WHERE successor.station = stays.station AND successor.first_date >= stays.last_date
                AND successor.last_date > stays.last_date
        ) THEN 'replaced'
        WHEN EXISTS (FROM days WHERE station = stays.station AND date > last_date) THEN 'silent'
        ELSE 'open'
    END AS ending
    FROM stays""",
)
