import random
from collections import defaultdict
from itertools import pairwise

import pytest

from ledgerhouse.operators.graph import connected_components
from ledgerhouse.reports import queries
from tests.banks import frame
from tests.comparing import to_row_multiset, defined


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:900]
    ring = nodes[900:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
        *pairwise(ring[::-1]),
    ]
    components_df = connected_components(frame(spark, {"a": "int", "b": "int"}, edges))
    assert to_row_multiset(components_df) == {
        (node, min(component)): 1
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize("bank", ["small", "awkward", "empty"])
@pytest.mark.parametrize("job", [queries.fraud_risk_propagation])
def test_risk_propagation_matches_reference_personalized_pagerank(
    job, bank, banks, result
):
    adjacency = defaultdict(set)
    for row in defined("stg_transactions", banks[bank]).to_pylist():
        is_purchase = (
            row["status"] == "Completed"
            and row["transaction_direction"] == "debit"
            and row["merchant_name"]
        )
        if is_purchase and row["account_id"] is not None:
            account = ("account", row["account_id"])
            merchant = ("merchant", row["merchant_name"])
            adjacency[account].add(merchant)
            adjacency[merchant].add(account)
    alerts = defined("stg_fraud_alerts", banks[bank]).to_pylist()
    sources = {
        ("account", alert["account_id"])
        for alert in alerts
        if alert["is_confirmed_fraud"]
    } & adjacency.keys()

    scores = initial_scores = {
        node: 1 / len(sources) if node in sources else 0 for node in adjacency
    }
    for _ in range(10):
        scores = {
            node: 0.15 * initial_scores[node]
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }

    rows = {(row["node_type"], row["node_id"]): row for row in result.to_pylist()}
    assert len(rows) == result.num_rows
    assert {node: row["score"] for node, row in rows.items()} == pytest.approx(
        scores, rel=1e-12
    )
    assert all(
        (row["degree"], row["is_source"]) == (len(adjacency[node]), node in sources)
        for node, row in rows.items()
    )
