"""Display formatting for the explorer table.

These helpers return SQL strings so that all columns can be formatted in a single projection.
"""

_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Below this threshold, a value's integer count of hundredths is exactly representable as a double.
_LARGE_NUMBER_THRESHOLD = 10**13

# Using a lambda keeps this rare case out of Spark's generated code for each of the 32 columns.
_LARGE_NUMBER_FORMAT_SQL = """huge -> if(
    huge = rint(huge),
    format_string('%.0f', huge),
    string(round(bigint(huge) + CAST(huge % 1 AS decimal(12, 10)), 2)))"""


def format_timestamp_sql(ts_col: str) -> str:
    """Build SQL that formats a timestamp in UTC, truncating fractional seconds."""
    utc_timestamp = (
        f"timestampadd(SECOND, unix_seconds({ts_col}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return f"date_format({utc_timestamp}, '{_TIME_PATTERN}')"


def format_number_sql(value: str) -> str:
    """Build SQL that formats a double with no decimals if it is whole, otherwise exactly two.

    Rounds the exact binary value, with ties away from zero: 1.005 is stored as slightly less and
    gives ``1.00``, while 0.125 gives ``0.13``. Each of Spark's built-in formatters gets one of
    these cases wrong. Multiplying by 100 also introduces rounding error, so the tie check
    multiplies by 128, 32 and 4 instead, which is exact.
    """
    abs_value = f"abs({value})"
    scaled_floor = f"floor({abs_value} * 100)"
    midpoint_diff = f"{abs_value} * 128 - ({scaled_floor} + 0.5D) - {abs_value} * 32 + {abs_value} * 4"
    hundredths = f"CAST({scaled_floor} + int({midpoint_diff} >= 0) AS decimal(16, 0))"
    return f"""
        CASE
            WHEN {abs_value} >= {_LARGE_NUMBER_THRESHOLD} THEN transform(array({value}), {_LARGE_NUMBER_FORMAT_SQL})[0]
            WHEN {value} = rint({value}) THEN string(floor({value}))
            ELSE concat(if({value} < 0, '-', ''), string({hundredths} * 0.01))
        END"""
