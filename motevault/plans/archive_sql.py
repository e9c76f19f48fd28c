"""DuckDB reference queries for `motevault.plans.archive`."""

from motevault.plans.inputs import STUDY_DAY, STUDY_END
from motevault.plans.shared_sql import (
    INVENTORY_CTE,
    MEASURE_LIST,
    METADATA_CTE,
    PM25_CTE,
    RESPONSES_CTE,
    ARCHIVE_ROWS_CTE,
    query,
)
from motevault.schema import MEASURES

WRITE_PARTITIONED_ARCHIVE = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT station, date, count(*) AS row_count, count(DISTINCT sensor) AS sensor_count,
           min(time_stamp) AS first_time, max(time_stamp) AS last_time,
           sum(list_count([{MEASURE_LIST}]))::BIGINT AS value_count, 1::BIGINT AS file_count
    FROM archive_rows GROUP BY station, date""",
)

_VERSIONS = f"""
    SELECT station, date, sensor, time_stamp, list_sort(list(DISTINCT [{MEASURE_LIST}])) AS versions
"""

COMPARE_REFETCHED_DAYS = query(
    ARCHIVE_ROWS_CTE,
    RESPONSES_CTE,
    f"""
    stored AS ({_VERSIONS} FROM archive_rows GROUP BY ALL),
    fetched AS (
        {_VERSIONS} FROM samples
        WHERE response_id IN (SELECT max(response_id) FROM samples GROUP BY station, date)
        GROUP BY ALL
    )""",
    """
    SELECT station, date, count(time_stamp) FILTER (stored.versions IS NULL) AS added_samples,
           count(time_stamp) FILTER (fetched.versions IS NULL) AS withdrawn_samples,
           count(time_stamp) FILTER (stored.versions != fetched.versions) AS changed_samples,
           count(time_stamp) FILTER (stored.versions = fetched.versions) AS unchanged_samples
    FROM stored FULL JOIN fetched USING (station, date, sensor, time_stamp)
    GROUP BY station, date HAVING count(stored.versions) > 0 AND count(fetched.versions) > 0""",
)

RESTATE_ARCHIVED_DAYS = query(
    ARCHIVE_ROWS_CTE,
    RESPONSES_CTE,
    """
    days AS (
        SELECT * FROM (SELECT station, date, count(*) AS rows_before FROM archive_rows GROUP BY ALL)
        LEFT JOIN (
            SELECT station, date, max(response_id) AS response_id FROM samples GROUP BY ALL
        ) USING (station, date)
    ),
    restated AS (
        SELECT days.*, time_stamp, pm2_5_atm_a FROM days JOIN samples USING (response_id)
        UNION ALL
        SELECT days.*, time_stamp, pm2_5_atm_a FROM days JOIN archive_rows USING (station, date)
        WHERE response_id IS NULL
    )""",
    """
    SELECT station, date, response_id, rows_before, count(*) AS rows_after,
           max(time_stamp) AS last_time, sum(pm2_5_atm_a) AS pm25_a_sum
    FROM restated GROUP BY ALL""",
)

MERGE_LATE_SAMPLES = query(
    ARCHIVE_ROWS_CTE,
    RESPONSES_CTE,
    """
    incoming AS (
        SELECT * EXCLUDE (response_id, sample_no)
        FROM samples SEMI JOIN archive_rows USING (station, date)
        QUALIFY row_number() OVER (
            PARTITION BY station, date, sensor, time_stamp ORDER BY response_id DESC, sample_no DESC
        ) = 1 AND time_stamp IS NOT NULL
    )""",
    """
    SELECT *, 'kept' AS merge_action
    FROM archive_rows ANTI JOIN incoming USING (station, date, sensor, time_stamp)
    UNION ALL
    SELECT *, 'replaced'
    FROM incoming SEMI JOIN archive_rows USING (station, date, sensor, time_stamp)
    UNION ALL
    SELECT *, 'inserted'
    FROM incoming ANTI JOIN archive_rows USING (station, date, sensor, time_stamp)
    """,
)

DEDUPE_AND_REFILE_ARCHIVE = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT * REPLACE (time_stamp::DATE AS date),
           count(*) OVER (PARTITION BY station, sensor, time_stamp) AS copy_count
    FROM archive_rows WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, sensor, time_stamp
        ORDER BY list_count([{MEASURE_LIST}]) DESC,
                 {", ".join(f"{measure} DESC NULLS LAST" for measure in MEASURES)}
    ) = 1""",
)

# Excludes the file count, which depends on the writer.
MONTHLY_CONTENT = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT station, date_trunc('month', date)::DATE AS month_start,
           count(DISTINCT date) AS day_count, count(*) AS row_count,
           sum(list_count([{MEASURE_LIST}]))::BIGINT AS value_count,
           min(time_stamp) AS first_time, max(time_stamp) AS last_time
    FROM archive_rows GROUP BY ALL""",
)

UPSERT_STATION_DIRECTORY = query(
    METADATA_CTE,
    """
    SELECT * FROM metadata JOIN (
        SELECT station, count(*) AS record_count,
               count(DISTINCT (latitude, longitude)) FILTER (latitude + longitude IS NOT NULL) > 1
                   AS moved
        FROM station_meta GROUP BY station
    ) USING (station)""",
)

REFRESH_INVENTORY = query(
    INVENTORY_CTE,
    f"""
    days AS (
        SELECT station, date, min(last_modified) < TIMESTAMPTZ '{STUDY_END}' AS is_old
        FROM data_objects GROUP BY ALL
    )""",
    """
    SELECT station, list(date ORDER BY date) AS dates,
           coalesce(list(date ORDER BY date) FILTER (NOT is_old), []) AS new_dates,
           count(*) FILTER (NOT is_old AND date < last_old) AS backfilled_days,
           CASE WHEN NOT bool_or(is_old) THEN 'added' WHEN bool_and(is_old) THEN 'unchanged'
                ELSE 'extended' END AS change_kind
    FROM (SELECT *, max(date) FILTER (is_old) OVER (PARTITION BY station) AS last_old FROM days)
    GROUP BY station""",
)

REFRESH_DAILY_SUMMARY = query(
    PM25_CTE,
    f"""
    SELECT station, time_stamp::DATE AS sample_day, count(*) AS sample_count,
           avg(pm25) AS mean_pm25, min(pm25) AS min_pm25, max(pm25) AS max_pm25,
           CASE WHEN max(date) < DATE '{STUDY_DAY}' THEN 'kept'
                WHEN min(date) >= DATE '{STUDY_DAY}' THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM pm25_rows GROUP BY ALL""",
)
