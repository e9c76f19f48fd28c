"""DuckDB reference queries for the expected final results of `motevault.plans.streams`."""

from motevault.plans.shared_sql import (
    INVENTORY_CTE,
    PM25_CTE,
    RESPONSES_CTE,
    query,
    utc_timestamp_sql,
)

STREAM_ARCHIVE = query(
    RESPONSES_CTE,
    INVENTORY_CTE,
    f"""
    SELECT * EXCLUDE (response_id, sample_no) FROM samples
    WHERE response_id IN (
        SELECT min(response_id) FROM checked ANTI JOIN archived USING (station, date)
        WHERE verdict = 'ok' AND {utc_timestamp_sql("received_at")} >= date + 1 GROUP BY station, date
    )""",
)

STREAM_DISTINCT_SAMPLES = query(
    RESPONSES_CTE,
    """
    SELECT sensor, time_stamp, response_id, station, pm2_5_atm_a AS pm25_a, pm2_5_atm_b AS pm25_b
    FROM samples WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor, time_stamp ORDER BY response_id, sample_no) = 1
    """,
)

STREAM_STATION_COVERAGE = query(
    INVENTORY_CTE,
    f"""
    SELECT station, list(DISTINCT date ORDER BY date) AS dates, count(DISTINCT date) AS day_count,
           default_start, max(date) AS last_date, count(*) AS object_count,
           max({utc_timestamp_sql("last_modified")}) AS updated_at
    FROM data_objects JOIN windows USING (station) GROUP BY ALL""",
)

STREAM_HOURLY_PM25 = query(
    PM25_CTE,
    """
    SELECT station, hour_start, count(*) AS sample_count, avg(pm25) AS mean_pm25,
           min(pm25) AS min_pm25, max(pm25) AS max_pm25
    FROM pm25_rows GROUP BY ALL""",
)

STREAM_LATEST_CONDITIONS = query(
    PM25_CTE,
    """
    SELECT station, sensor, time_stamp, pm25, count(*) OVER (PARTITION BY station) AS sample_count,
           time_stamp < max(time_stamp) OVER () - INTERVAL 24 HOURS AS silent
    FROM pm25_rows
    QUALIFY row_number() OVER (
        PARTITION BY station ORDER BY time_stamp DESC, sensor DESC, pm25 DESC
    ) = 1""",
)

STREAM_SMOKE_ALERTS = query(
    PM25_CTE,
    """
    moments AS (
        SELECT station, time_stamp, max(pm25) AS pm25,
               time_stamp - lag(time_stamp) OVER (PARTITION BY station ORDER BY time_stamp) AS pause
        FROM pm25_rows WHERE round(pm25, 6) > 55.4 GROUP BY station, time_stamp
    )""",
    """
    SELECT station, min(time_stamp) AS first_time, max(time_stamp) AS last_time,
           count(*) AS time_count, max(pm25) AS peak_pm25
    FROM (
        SELECT *, count(*) FILTER (pause >= INTERVAL 90 MINUTES)
                      OVER (PARTITION BY station ORDER BY time_stamp) AS spell
        FROM moments
    ) GROUP BY station, spell HAVING count(*) >= 3""",
)

STREAM_MONITOR_PAIRS = query(
    PM25_CTE,
    f"""
    monitors AS (
        SELECT * REPLACE ({utc_timestamp_sql("hour_start")} AS hour_start) FROM monitor_hours
        WHERE reference_pm25 BETWEEN 0 AND 1000
    )""",
    """
    SELECT station, sensor, time_stamp, pm25, monitors.hour_start, reference_pm25
    FROM pm25_rows JOIN monitors USING (station)
    WHERE time_stamp >= monitors.hour_start AND time_stamp < monitors.hour_start + INTERVAL 1 HOUR
    """,
)
