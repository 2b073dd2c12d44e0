"""Route-network jobs against brute-force versions computed in plain Python."""

import collections
import os

import duckdb
import numpy as np

from contrail.operators import network as nw
from contrail.plans import network as q

EDGES_SQL = """
SELECT {src} AS src, {dst} AS dst, count(*) AS w FROM {table}
WHERE estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL
  AND estDepartureAirport <> estArrivalAirport
GROUP BY 1, 2"""


def _edges(root, table_sql="read_parquet('{p}')"):
    p = os.path.join(root, "flight_sightings.parquet")
    sql = EDGES_SQL.format(src="estDepartureAirport", dst="estArrivalAirport", table=table_sql.format(p=p))
    return duckdb.sql(sql).fetchall()


def test_reachability_matches_bfs(spark, sf001):
    edges = _edges(sf001)
    adj = collections.defaultdict(set)
    for s, d, _ in edges:
        adj[s].add(d)
    origin = q.busiest_departure_airport(spark, sf001)
    dist = {origin: 0}
    todo = collections.deque([origin])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    want = {(a, d) for a, d in dist.items() if a != origin and d <= 4}
    got = {(r.airport, r.legs) for r in q.airport_reachability(spark, sf001, origin).collect()}
    assert got == want


def test_unknown_origin_gives_no_rows(spark, sf001):
    assert q.airport_reachability(spark, sf001, origin="NOPE").count() == 0


def test_components_match_union_find(spark, sf001):
    edges = _edges(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {}
    for ms in members.values():
        for x in ms:
            want[x] = (min(ms), len(ms))
    got = {r.airport: (r.component, r.component_size) for r in q.route_network_components(spark, sf001).collect()}
    assert got == want


def test_rank_matches_linear_solve(spark):
    # Small made-up network with a dangling airport (D) and a repeated route.
    rows = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A")]
    df = spark.createDataFrame(
        [(s, d) for s, d in rows], "estDepartureAirport string, estArrivalAirport string"
    )
    got = {r.airport: (r.score, r.score_rank) for r in nw.airport_rank(nw.route_edges(df)).collect()}
    names = sorted({x for e in rows for x in e})
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d in rows:
        w[idx[s], idx[d]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    score = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for a in names:
        assert abs(got[a][0] - score[idx[a]]) < 1e-12
    order = sorted(names, key=lambda a: -round(score[idx[a]], 12))
    for a in names:
        higher = sum(1 for b in names if round(score[idx[b]], 12) > round(score[idx[a]], 12))
        assert got[a][1] == higher + 1, order


def test_network_queries_match_recursive_sql(spark, sf001):
    from tests.sql_check import assert_same_rows

    assert_same_rows(q.airport_reachability(spark, sf001), sf001, q.AIRPORT_REACHABILITY_SQL)
    assert_same_rows(q.route_network_components(spark, sf001), sf001, q.ROUTE_NETWORK_COMPONENTS_SQL)
