"""DuckDB reference queries for `motevault.plans.air_quality`."""

from motevault.operators.averages import HOURLY_QUANTITIES
from motevault.plans.shared_sql import (
    PM25_CTE,
    ARCHIVE_ROWS_CTE,
    channel_mean_sql,
    query,
)


def _valid_or_null_sql(measure: str) -> str:
    return f"""if(EXISTS (
        FROM variable_catalog
        WHERE variable_name = '{measure}' AND {measure} NOT BETWEEN min_valid AND max_valid
    ), NULL, {measure})"""


_ROW_MEANS = ", ".join(
    f"list_avg([{_valid_or_null_sql(f'{quantity}_a')}, {_valid_or_null_sql(f'{quantity}_b')}]) AS {name}"
    for name, quantity in HOURLY_QUANTITIES.items()
)

HOURLY_STATION_MEANS = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT station, date_trunc('hour', time_stamp) AS hour_start, count(*) AS row_count,
           {", ".join(f"avg({name}) AS {name}" for name in HOURLY_QUANTITIES)}
    FROM (SELECT station, time_stamp, {_ROW_MEANS} FROM archive_rows)
    WHERE time_stamp IS NOT NULL GROUP BY ALL""",
)

DAILY_AIR_QUALITY_INDEX = query(
    PM25_CTE,
    """
    bands (low, high, index_low, index_high, category) AS (
        VALUES (0, 90, 0, 50, 'good'), (91, 354, 51, 100, 'moderate'),
               (355, 554, 101, 150, 'sensitive'), (555, 1254, 151, 200, 'unhealthy'),
               (1255, 2254, 201, 300, 'very_unhealthy'), (2255, 3254, 301, 500, 'hazardous'),
               (3255, 10000, 500, 500, 'hazardous')
    )""",
    """
    SELECT station, sample_day, hour_count::INTEGER AS hour_count, tenths / 10 AS concentration,
           index_low + floor((index_high - index_low) * (tenths - low) / (high - low) + 0.5)::INT
               AS aqi,
           category
    FROM (SELECT *, round(pm25 * 1000000)::BIGINT // 100000 AS tenths FROM daily)
    JOIN bands ON tenths BETWEEN low AND high""",
)

NOWCAST_PM25 = query(
    PM25_CTE,
    """
    trailing_hours AS (
        SELECT own.*, past.pm25 AS value, date_diff('hour', past.hour_start, own.hour_start) AS age,
               if(max(past.pm25) OVER together = 0, 1,
                  greatest(0.5, min(past.pm25) OVER together / max(past.pm25) OVER together)
               ) AS decay
        FROM hourly own JOIN hourly past ON own.station = past.station
            AND past.hour_start BETWEEN own.hour_start - INTERVAL 11 HOURS AND own.hour_start
        WINDOW together AS (PARTITION BY own.station, own.hour_start)
    )""",
    """
    SELECT station, hour_start, any_value(pm25) AS pm25, count(*)::INTEGER AS hour_count,
           if(count(*) FILTER (age <= 2) >= 2, sum(value * decay ** age) / sum(decay ** age), NULL)
               AS nowcast
    FROM trailing_hours GROUP BY station, hour_start""",
)

HUMIDITY_CORRECTED_PM25 = query(
    PM25_CTE,
    f"""
    SELECT *, CASE WHEN humidity IS NOT NULL
                   THEN greatest(0, 0.524 * pm25 - 0.0862 * humidity + 5.75) END AS corrected_pm25
    FROM (
        SELECT station, hour_start, avg(pm25) AS pm25,
               avg({channel_mean_sql("humidity", high="100")}) AS humidity
        FROM pm25_rows GROUP BY station, hour_start
    )""",
)

ROLLING_24H_PM25 = query(
    PM25_CTE,
    """
    SELECT station, time_stamp, count(*) OVER trailing_day AS sample_count,
           avg(pm25) OVER trailing_day AS mean_pm25, max(pm25) OVER trailing_day AS max_pm25
    FROM pm25_rows
    WINDOW trailing_day AS (
        PARTITION BY station ORDER BY epoch_us(time_stamp) RANGE 86399999999 PRECEDING
    )
    QUALIFY row_number() OVER (PARTITION BY station, time_stamp) = 1""",
)

EXCEEDANCE_EPISODES = query(
    PM25_CTE,
    """
    SELECT station, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
           count(*) AS hour_count, avg(pm25) AS mean_pm25, max(pm25) AS peak_pm25,
           first(hour_start ORDER BY round(pm25, 6) DESC, hour_start) AS peak_hour
    FROM (
        SELECT *,
               hour_start - to_hours(row_number() OVER (PARTITION BY station ORDER BY hour_start))
                   AS run
        FROM hourly WHERE round(pm25, 6) > 35.4
    ) GROUP BY station, run HAVING count(*) >= 3""",
)

GAP_FILLED_HOURLY_PM25 = query(
    PM25_CTE,
    """
    spans AS (
        SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS width,
               lead(pm25) OVER in_order AS next_pm25
        FROM hourly WINDOW in_order AS (PARTITION BY station ORDER BY hour_start)
    )""",
    """
    SELECT *, false AS filled FROM hourly
    UNION ALL
    SELECT station, hour_start + to_hours(step),
           (pm25 * (width - step) + next_pm25 * step) / width, true
    FROM (SELECT *, unnest(range(1, width)) AS step FROM spans WHERE width BETWEEN 2 AND 7)""",
)

PM25_PERIOD_REPORT = query(
    PM25_CTE,
    """
    SELECT ['station_month', 'station', 'month', 'network'][grouping(station, month_start) + 1]
               AS grain,
           station, month_start, count(*) AS day_count, avg(pm25) AS mean_pm25,
           list(pm25 ORDER BY pm25)[ceil(98 * count(*) / 100)::BIGINT] AS p98_pm25,
           max(pm25) AS max_pm25, count(*) FILTER (round(pm25, 6) > 35) AS days_over_35
    FROM (SELECT *, date_trunc('month', sample_day)::DATE AS month_start FROM daily)
    GROUP BY CUBE (station, month_start) HAVING count(*) > 0""",
)

DIURNAL_PROFILE = query(
    PM25_CTE,
    """
    SELECT station, hour(hour_start)::INTEGER AS hour_of_day, count(*) AS day_count,
           avg(pm25) AS mean_pm25, quantile_cont(pm25, 0.5) AS median_pm25,
           quantile_cont(pm25, 0.9) AS p90_pm25
    FROM hourly GROUP BY ALL""",
)

PARTICLE_SIZE_PROFILE = query(
    """
    counts AS (
        SELECT station, date, [count_0_3_um_a, count_0_5_um_a, count_1_0_um_a, count_2_5_um_a,
                               count_5_0_um_a, count_10_0_um_a, 0] AS cumulative
        FROM readings
        WHERE list_count(cumulative) = 7 AND cumulative = list_reverse_sort(cumulative)
    )""",
    """
    SELECT station, date, ['0.3', '0.5', '1.0', '2.5', '5.0', '10.0'][size] AS size_class,
           count(*) AS sample_count, avg(cumulative[size] - cumulative[size + 1]) AS mean_count,
           mean_count / nullif(sum(mean_count) OVER (PARTITION BY station, date), 0) AS share
    FROM (SELECT *, unnest(range(1, 7)) AS size FROM counts) GROUP BY station, date, size""",
)

HAZE_SUMMARY = query(
    ARCHIVE_ROWS_CTE,
    """
    SELECT station, count(*) AS day_count, avg(haze) AS mean_deciviews,
           list_avg(list(haze ORDER BY haze)[:ceil(count(*) / 5)::BIGINT]) AS clearest_deciviews,
           list_avg(list(haze ORDER BY haze DESC)[:ceil(count(*) / 5)::BIGINT])
               AS haziest_deciviews,
           min(visual_range) AS min_visual_range
    FROM (
        SELECT station, avg(deciviews_a) AS haze, min(visual_range_a) AS visual_range
        FROM archive_rows WHERE time_stamp IS NOT NULL AND deciviews_a IS NOT NULL
        GROUP BY station, time_stamp::DATE
    ) GROUP BY station""",
)
