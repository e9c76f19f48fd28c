"""DuckDB SQL equivalents of the plans in `motevault.plans.quality`."""

from motevault.plans.shared_sql import (
    CELLS_CTE,
    MEASURE_LIST,
    PM25_CTE,
    ARCHIVE_ROWS_CTE,
    query,
    utc_timestamp_sql,
)

DAILY_COMPLETENESS = query(
    ARCHIVE_ROWS_CTE,
    """
    SELECT station, date, count(*) AS row_count, count(*) - count(time_stamp) AS null_time_rows,
           count(time_stamp) - count(DISTINCT (sensor, time_stamp)) FILTER (time_stamp IS NOT NULL)
               AS repeated_rows,
           count(*) FILTER (time_stamp::DATE != date) AS misfiled_rows,
           (count(DISTINCT hour(time_stamp)) FILTER (time_stamp::DATE = date))::INTEGER
               AS hours_covered,
           hours_covered >= 18 AS complete
    FROM archive_rows GROUP BY station, date""",
)

MEASURE_PROFILE = query(
    CELLS_CTE,
    """
    SELECT station, variable_name, count(value) AS value_count,
           count(*) - count(value) AS null_count, count(*) FILTER (invalid) AS invalid_count,
           min(value) AS min_value, max(value) AS max_value,
           avg(value) FILTER (invalid IS NOT TRUE) AS valid_mean
    FROM (
        SELECT *, value < min_valid OR value > max_valid AS invalid
        FROM cells LEFT JOIN variable_catalog USING (variable_name)
    ) GROUP BY ALL""",
)

QUARANTINE_BAD_READINGS = query(
    CELLS_CTE,
    f"""
    SELECT station, date, sensor, time_stamp, variable_name, value AS bad_value,
           if(value < min_valid, 'too_low', 'too_high') AS reason
    FROM cells JOIN variable_catalog USING (variable_name)
    WHERE time_stamp IS NOT NULL AND (value < min_valid OR value > max_valid)
    UNION ALL
    SELECT station, date, sensor, time_stamp, NULL, NULL,
           if(time_stamp IS NULL, 'no_time', 'no_values')
    FROM archive_rows WHERE time_stamp IS NULL OR list_count([{MEASURE_LIST}]) = 0""",
)

REPORTING_OUTAGES = query(
    ARCHIVE_ROWS_CTE,
    """
    SELECT station, time_stamp AS last_seen, lead(time_stamp) OVER in_order AS next_seen,
           (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds,
           NOT list_has_any(sensors, lead(sensors) OVER in_order) AS sensor_changed
    FROM (
        SELECT station, time_stamp, list(DISTINCT sensor) AS sensors
        FROM archive_rows WHERE time_stamp IS NOT NULL GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY station ORDER BY time_stamp)
    QUALIFY next_seen > last_seen + INTERVAL 7200 SECONDS""",
)

CHANNEL_AGREEMENT = """
    SELECT station, sensor, date, count(a + b) AS pair_count,
           count(coalesce(a, b)) - count(a + b) AS single_count,
           avg(a) FILTER (b IS NOT NULL) AS mean_a, avg(b) FILTER (a IS NOT NULL) AS mean_b,
           avg(abs(a - b)) AS mean_abs_diff,
           count(*) FILTER (round(abs(a - b), 6) > greatest(5, round(0.7 * (a + b) / 2, 6)))
               AS disagree_count,
           disagree_count * 10 > pair_count AS suspect
    FROM (SELECT *, pm2_5_atm_a AS a, pm2_5_atm_b AS b FROM readings)
    GROUP BY station, sensor, date"""

STUCK_SENSOR_RUNS = query(
    CELLS_CTE,
    """
    points AS (
        SELECT station, sensor, variable_name, time_stamp, max(value) AS stuck_value
        FROM cells
        WHERE variable_name IN ('pm2_5_atm_a', 'pm2_5_atm_b')
            AND time_stamp IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL
    ),
    numbered AS (
        SELECT *,
               row_number() OVER (PARTITION BY station, sensor, variable_name ORDER BY time_stamp)
               - row_number() OVER (
                   PARTITION BY station, sensor, variable_name, stuck_value ORDER BY time_stamp
               ) AS run
        FROM points
    )""",
    """
    SELECT station, sensor, variable_name, min(time_stamp) AS run_start, max(time_stamp) AS run_end,
           stuck_value, count(*) AS point_count
    FROM numbered GROUP BY station, sensor, variable_name, stuck_value, run
    HAVING point_count >= 6 AND run_end >= run_start + INTERVAL 6 HOURS""",
)

PM25_SPIKES = query(
    PM25_CTE,
    """
    points AS (
        SELECT *, list(pm25) OVER (
            PARTITION BY station, sensor ORDER BY time_stamp
            ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
        ) AS around, list_median(around) AS window_median
        FROM (SELECT station, sensor, time_stamp, avg(pm25) AS pm25 FROM pm25_rows GROUP BY ALL)
    )""",
    """
    SELECT * EXCLUDE (around) FROM points
    WHERE len(around) = 7 AND round(pm25 - window_median, 6) > greatest(20, round(
        5 * list_median(list_transform(around, lambda value: abs(value - window_median))), 6))""",
)

COLLOCATION_COMPARISON = query(
    PM25_CTE,
    """
    compared AS (
        SELECT *, median(pm25) OVER together AS consensus
        FROM (SELECT station, sensor, hour_start, avg(pm25) AS pm25 FROM pm25_rows GROUP BY ALL)
        WINDOW together AS (PARTITION BY station, hour_start)
        QUALIFY count(*) OVER together >= 3
    )""",
    """
    SELECT station, sensor, count(*) AS hour_count, avg(pm25) AS mean_pm25,
           avg(consensus) AS mean_consensus, avg(pm25) / nullif(avg(consensus), 0) AS gain,
           sqrt(avg((pm25 - consensus) ** 2)) AS rmse
    FROM compared GROUP BY ALL""",
)

MONITOR_COMPARISON = query(
    PM25_CTE,
    f"""
    monitors AS (
        SELECT station, date_trunc('hour', {utc_timestamp_sql("hour_start")}) AS hour_start,
               avg(reference_pm25) AS truth
        FROM monitor_hours WHERE reference_pm25 BETWEEN 0 AND 1000 GROUP BY ALL
    ),
    fits AS (
        SELECT station, count(*) AS hour_count, avg(pm25) AS mean_pm25,
               avg(truth) AS mean_reference, sqrt(avg((pm25 - truth) ** 2)) AS rmse,
               regr_slope(pm25, truth) AS slope, regr_intercept(pm25, truth) AS intercept,
               corr(pm25, truth) ** 2 AS r_squared,
               count(*) >= 24 AND count(DISTINCT round(pm25, 6)) > 1
                   AND count(DISTINCT round(truth, 6)) > 1 AS can_fit
        FROM hourly JOIN monitors USING (station, hour_start) GROUP BY station
    )""",
    """
    SELECT station, hour_count, mean_pm25, mean_reference, rmse, if(can_fit, slope, NULL) AS slope,
           if(can_fit, intercept, NULL) AS intercept, if(can_fit, r_squared, NULL) AS r_squared
    FROM fits""",
)

FREQUENT_MEASURE_VALUES = query(
    CELLS_CTE,
    """
    SELECT variable_name, value + 0.0 AS frequent_value, count(*) AS estimated_count,
           (sum(count(*)) OVER (PARTITION BY variable_name))::BIGINT AS value_count
    FROM cells WHERE value IS NOT NULL GROUP BY variable_name, value
    QUALIFY estimated_count * 100 >= value_count""",
)
