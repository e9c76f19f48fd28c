import pytest

from motevault.jobs import release
from motevault.jobs.publishing import ReconciliationError
from tests.awkward import to_parquet_bytes
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    object_key,
    reading,
    collect_rows,
)


def sample(
    timestamp: str,
    pm25_a: float | None,
    pm25_b: float | None,
    humidity: float | None = 50.0,
    **overrides,
):
    return reading(
        "a", at(timestamp), pm25_a, pm2_5_atm_b=pm25_b, humidity_a=humidity, **overrides
    )


ROWS = [
    *(sample(f"01 {hour:02d}:00", 10, 10) for hour in range(18)),
    *(sample(f"02 {hour:02d}:00", 0, 0, 100) for hour in range(17)),
    # These two rows and a legacy row merge into one sample: both channels are 15, humidity is 40.
    sample("03 00:00", 10, None, 20, humidity_b=30, date=day(2)),
    sample("03 00:00", 20, -225, 255),
    # The channels differ by exactly 5, by exactly 70% of their mean, and by more than both limits.
    sample("03 01:00", 0, 5),
    sample("03 02:00", 13, 27),
    sample("03 02:30", 13, 27.1),
    sample("03 03:00", 1, 1, None),
    sample("03 03:30", 1, 1000.1),
    reading("a", None, 4),
]
LEGACY_DATA = {
    "sensor": ["s1"],
    "time_stamp": [at("03 00:00")],
    "pm2_5_atm_b": [15],
    "humidity_b": [70],
}
# The truncated file is synthetic test data.
FILES = [
    {"object_key": object_key("a", day(3)), "content": to_parquet_bytes(LEGACY_DATA)},
    {"object_key": object_key("a", day(4)), "content": b"cut"},
]


def publish(spark, root: str) -> release.Release:
    legacy_files_df = make_df(spark, FILES, "legacy_files")
    return release.publish_release(
        make_df(spark, ROWS, "readings"), legacy_files_df, root
    )


def test_release_reconciles_all_rows_on_rerun(spark, tmp_path):
    publish(spark, str(tmp_path))
    published = publish(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(published.daily),
        [
            ("a", day(1), 18, 18, 0, 0, 18, 5.24 - 4.31 + 5.75),
            ("a", day(2), 17, 17, 0, 0, 17, None),
            ("a", day(3), 8, 6, 2, 1, 3, None),
        ],
    )
    pm25_by_hour = dict(collect_rows(published.hourly, "hour_start", "pm25"))
    assert len(pm25_by_hour) == 38 and pm25_by_hour[at("02 00:00")] == 0
    assert pm25_by_hour[at("03 00:00")] == pytest.approx(
        0.524 * 15 - 0.0862 * 40 + 5.75
    )
    reasons = sorted(
        reason for (reason,) in collect_rows(published.quarantine, "reason")
    )
    assert reasons == ["disagrees", "incomplete", "incomplete", "no_time"]
    assert collect_rows(published.unreadable_files, "object_key") == [
        (object_key("a", day(4)),)
    ]


def test_release_is_not_published_when_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    original_validated_days = release.validated_days
    monkeypatch.setattr(
        release, "validated_days", lambda df: original_validated_days(df).limit(1)
    )
    with pytest.raises(ReconciliationError):
        publish(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        release.latest_release(spark, str(tmp_path))
