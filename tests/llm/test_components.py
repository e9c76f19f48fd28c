import random

import pytest

from motevault.llm import components
from tests.llm.corpus import smallest_reachable
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("shape", ["chain", "sparse"])
def test_maps_nodes_to_min_id_in_connected_component(
    spark, settings, monkeypatch, shape
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    monkeypatch.setattr(components, "_PENDING_LINKS", 10)
    rng, n_nodes = random.Random(1), 300
    shuffled_nodes = rng.sample(range(n_nodes), n_nodes)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False))
    if shape == "sparse":
        edges = [
            (rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(170)
        ] + [(5, 5)]

    # Offset the node IDs so that half of them are negative.
    rows = [{"node": src - 150, "other": dst - 150} for src, dst in edges + edges[:9]]
    components_df = components.find_connected_components(
        make_df(spark, rows, "node long, other long").repartition(8)
    )
    expected = enumerate(smallest_reachable(n_nodes, edges))
    assert sorted(collect_rows(components_df)) == [
        (n - 150, root - 150) for n, root in expected if n != root
    ]
