import random
from itertools import pairwise

import pyarrow as pa
import pytest

from lotline.operators.components import with_components
from tests.support import collect_by_key


@pytest.mark.parametrize("name", [int, str])
@pytest.mark.parametrize("in_many_tasks", [False, True])
def test_labels_chains_stars_cycles_and_isolated_nodes(
    spark, settings, name, in_many_tasks
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": not in_many_tasks})
    nodes = [
        name(node_id)
        for node_id in random.Random(0).sample(range(2**62, 2**62 + 3000), 3000)
    ]
    chain = nodes[:1500]
    star = nodes[1500:2500]
    cycle = sorted(nodes[2500:2990])
    isolated = nodes[2990:]
    edges = [
        *pairwise(chain),
        *((star[0], neighbor) for neighbor in star),
        *pairwise(cycle * 2),
        (isolated[0], None),
    ]
    src, dst = zip(*edges)
    nodes_df, edges_df = (
        spark.createDataFrame(pa.table(columns))
        for columns in ({"node": nodes}, {"a": src, "b": dst})
    )

    component_by_node = collect_by_key(
        with_components(nodes_df, "node", edges_df), "node", "component"
    )
    for members in (
        chain,
        star,
        cycle,
        *([isolated_node] for isolated_node in isolated),
    ):
        (label,) = {component_by_node[node] for node in members}
        assert label in members
