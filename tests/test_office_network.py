"""Office network queries against plain calculations on hand-built flows."""

import small_tables as st
from fleetcube.operators import graph
from fleetcube.sources.tables import read_parquet_tables

from data_folders import data_dir


def plain_rank(flows, nodes, damping=0.85):
    out = {a: sum(w for (s, _), w in flows.items() if s == a) for a in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        stuck = sum(rank[a] for a in nodes if not out[a])
        rank = {b: (1 - damping) / len(nodes) + damping * (stuck / len(nodes) + sum(rank[a] * w / out[a] for (a, t), w in flows.items() if t == b))
                for b in nodes}
    return rank


def test_rank_and_components_match_plain_versions(spark):
    for tables in (st.build(spark), read_parquet_tables(spark, data_dir("sf0.001"))):
        nodes = sorted({r[0] for r in tables.office_data.select("office_data_id").collect()})
        flows = {(r["src"], r["dst"]): r["weight"] for r in graph.office_flows(tables).collect()}
        wanted = plain_rank(flows, nodes)
        found = {r["office_data_id"]: r["rank"] for r in graph.flow_rank(tables).collect()}
        assert set(found) == set(nodes) and all(abs(found[a] - wanted[a]) < 1e-9 for a in nodes)
        label = {a: a for a in nodes}
        for _ in nodes:
            for a, b in flows:
                label[a] = label[b] = min(label[a], label[b])
        assert {r["office_data_id"]: r["component"] for r in graph.flow_components(tables).collect()} == label
