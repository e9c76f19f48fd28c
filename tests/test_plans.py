"""Compare each plan with its reference SQL, where the result can be expressed in SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from motevault.plans.catalog import PLANS
from tests import coarse
from tests.support import assert_matches_sql, get_sample_tables_dir, write_tables


def get_reference_sql(name: str) -> str | None:
    module = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]

# Plans whose partitioning strategy differs most from their reference SQL.
TIE_SENSITIVE_PLANS = [
    "archive_gap_runs",
    "attribute_readings_to_deployments",
    "calibration_chain",
    "collocation_comparison",
    "nearest_stations",
    "neighbour_check",
    "neighbour_lag_correlation",
    "page_selections",
    "pm25_spikes",
    "reporting_outages",
    "rolling_24h_pm25",
    "sensor_tenures",
    "shadowed_deployments",
    "smoke_event_clusters",
    "stream_smoke_alerts",
    "stuck_sensor_runs",
]

COMPARISON_CASES = [
    *((name, "awkward") for name in PLANS_WITH_SQL),
    *((name, "sample") for name in PLANS_WITH_SQL),
    *((name, "coarse") for name in TIE_SENSITIVE_PLANS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    table_dirs = {
        "awkward": awkward_tables,
        "sample": get_sample_tables_dir("sf0.001"),
        "coarse": write_tables(
            tmp_path_factory.mktemp("coarse"), coarse.network(seed=1)
        ),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        result_df = PLANS[name](spark, table_dirs[tables])
        assert_matches_sql(result_df, get_reference_sql(name), table_dirs[tables])

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), COMPARISON_CASES)
def test_plan_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert PLANS[name](spark, write_tables(tmp_path, {})).isEmpty()


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in docs] == []
