"""Cycle components against a brute-force reachability check, on graphs built here."""

from __future__ import annotations

import random

import pytest

from onair.operators.graphs import connected_components, strongly_connected_components


def _brute_scc(edges):
    nodes = {u for e in edges for u in e}
    succ = {u: set() for u in nodes}
    for u, v in edges:
        succ[u].add(v)

    def reach(u):
        seen, todo = set(), [u]
        while todo:
            x = todo.pop()
            for y in succ[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    r = {u: reach(u) for u in nodes}
    out = {}
    for u in nodes:
        comp = {v for v in nodes if v in r[u] and u in r[v]} | {u}
        if len(comp) > 1 or u in succ[u]:
            out[u] = (min(comp), len(comp))
    return out


def _functional(rng, chain=300):
    edges = [(i, i + 1) for i in range(1, chain)] + [(chain, chain - 10)]   # a long chain into a cycle
    edges += [(400, 400), (401, 402), (402, 401), (403, 999)]      # self-loop, pair, dangling favourite
    edges += [(500 + i, 500 + rng.randrange(0, 60)) for i in range(60)]
    return edges


def _general(rng):
    edges = _functional(rng)
    return edges + [(1, 20), (235, 10), (401, 400), (520, 521), (800, 800), (800, 801), (810, 811), (811, 810), (811, 812), (812, 300)]


@pytest.mark.parametrize("build", [_functional, _general])
def test_cycle_components_match_brute_force(spark, build):
    edges = build(random.Random(3))
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: (r.component_id, r.component_size) for r in strongly_connected_components(df).collect()}
    assert got == _brute_scc(edges)


def test_connected_components_on_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 501), (700, 700)]
    nodes = spark.createDataFrame([(n,) for n in {x for e in edges for x in e} | {900}], "node bigint")
    got = {r.node: r.component_id for r in
           connected_components(nodes, spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert all(got[i] == 1 for i in range(1, 201))
    assert got[500] == got[501] == 500 and got[700] == 700 and got[900] == 900
