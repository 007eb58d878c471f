"""Connected components and identity jobs against brute-force union-find."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from adpulse.operators import graph, identity
from adpulse.plans import graph as jobs


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def _components(spark, vertices, edges, kind="bigint"):
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}")
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r["id"]: r["component"] for r in graph.connected_components(v, e).collect()}


def test_shared_lines_join_households(spark):
    # Made up for the test: a ring of three households over three lines, a pair, and a person alone.
    edges = [(11, 901), (12, 901), (12, 902), (13, 902), (13, 903), (11, 903), (31, 950), (32, 950)]
    got = _components(spark, [11, 12, 13, 31, 32, 77], edges)
    assert {k for k, c in got.items() if c == 11} == {11, 12, 13, 901, 902, 903}
    assert {k for k, c in got.items() if c == 31} == {31, 32, 950}
    assert got[77] == 77


def test_a_vertex_with_most_edges_is_joined_by_broadcast(spark):
    edges = [(1, i) for i in range(2, 3000)] + [(i, i + 1) for i in range(5000, 5200)] + [(2999, 5000)]
    assert _components(spark, [], edges) == {i: 1 for i in [*range(1, 3000), *range(5000, 5201)]}


def test_empty_cycle_chain_and_hub(spark):
    assert _components(spark, [], []) == {}
    cycle = [(i, (i + 1) % 7) for i in range(7)]
    assert set(_components(spark, [], cycle).values()) == {0}
    chain = [(i + 1, i) for i in range(1, 1000)] + [(5, 5)]
    got = _components(spark, [], chain)
    assert len(got) == 1000 and set(got.values()) == {1}
    hub = [(0, i) for i in range(1, 300)] + [(1000 + i, 1001 + i) for i in range(5)]
    got = _components(spark, [], hub)
    assert got == _union_find([], hub)


def test_random_graph_matches_union_find(spark):
    import random

    rnd = random.Random(7)
    vertices = list(range(400))
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(300)]
    assert _components(spark, vertices, edges) == _union_find(vertices, edges)


def test_string_ids_that_hash_alike_stay_apart(spark):
    got = _components(spark, ["IM:Aa", "IM:BB"], [("IM:Aa", "MC:x")], "string")
    assert got == {"IM:Aa": "IM:Aa", "IM:BB": "IM:BB", "MC:x": "IM:Aa"}


def test_merged_profiles_hand_worked(spark):
    tagged = spark.createDataFrame(
        [(["IM:1", "MC:m"], [("t", 1)]), (["MC:m", "ID:x"], [("t", 1)]), (["IM:2"], [("t", 1)])],
        "ids array<string>, tags array<struct<tag:string,weight:bigint>>",
    )
    comps = identity.identity_components(tagged.select("ids"))
    got = sorted(tuple(r) for r in identity.merged_profiles(tagged, comps).collect())
    assert got == [("ID:x", "t", 2), ("IM:2", "t", 1)]


def _brute_identity(data_dir):
    con = duckdb.connect()
    from adpulse.plans.tagging_sql import ALL_IDS, HAS_ID

    lists = [r[0] for r in con.execute(
        f"SELECT ids FROM (SELECT {ALL_IDS} AS ids FROM read_parquet('{data_dir}/ad_log.parquet') "
        f"WHERE {HAS_ID}) WHERE len(ids) > 0").fetchall()]
    edges = [(ids[0], x) for ids in lists for x in ids]
    return lists, edges


def test_identity_components_match_union_find(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        _, edges = _brute_identity(d)
        want = _union_find([], edges)
        got = {r["id"]: r["component"] for r in jobs.identity_components(spark, d).collect()}
        assert got == want


def test_identity_edges_and_vertices_on_odd_rows(spark, odd_dir):
    lists, edges = _brute_identity(odd_dir)
    got = {(r["src"], r["dst"]) for r in jobs.identity_edges(spark, odd_dir).collect()}
    assert got == set(edges)
    vertices = jobs.identity_vertices(spark, odd_dir).collect()
    assert sorted(r["id"] for r in vertices) == sorted({x for ids in lists for x in ids})
    for r in vertices:
        tags = [t["tag"] for t in r["tags"]]
        assert tags == sorted(set(tags))


def test_hubs_and_capped_components_match_brute_force(spark, data_dir):
    lists, edges = _brute_identity(data_dir)
    nbrs = {}
    for a, b in edges:
        if a != b:
            nbrs.setdefault(a, set()).add(b)
            nbrs.setdefault(b, set()).add(a)
    hubs = {k: len(v) for k, v in nbrs.items() if len(v) >= 50}
    got = {r["id"]: r["degree"] for r in jobs.hub_device_ids(spark, data_dir).collect()}
    assert got == hubs
    kept = [[x for x in ids if x not in hubs] for ids in lists]
    kept_edges = [(ids[0], x) for ids in kept if ids for x in ids]
    want = _union_find([], kept_edges)
    got = {r["id"]: r["component"] for r in jobs.identity_components_capped_hubs(spark, data_dir).collect()}
    assert got == want


def test_graph_jobs_match_union_find(spark, data_dir):
    con = duckdb.connect()
    vertices = [r[0] for r in con.execute(f"SELECT id FROM '{data_dir}/graph_vertices.parquet'").fetchall()]
    edges = con.execute(f"SELECT src, dst FROM '{data_dir}/graph_edges.parquet'").fetchall()
    want = _union_find(vertices, edges)
    got = {r["id"]: r["component"] for r in jobs.connected_components(spark, data_dir).collect()}
    assert got == want
    members = jobs.example_graph_components(spark, data_dir).collect()
    listed = [m["id"] for r in members for m in r["members"]]
    assert sorted(listed) == sorted(vertices)
    for r in members:
        ids = [m["id"] for m in r["members"]]
        assert ids == sorted(ids) and all(want[i] == r["component"] for i in ids)


def test_merged_weight_is_conserved(spark, data_dir):
    merged = jobs.merged_identity_profiles(spark, data_dir)
    tagged = jobs._tagged_all_ids(spark, data_dir)
    total = tagged.select(F.sum(F.size("tags"))).first()[0]
    assert merged.select(F.sum("weight")).first()[0] == total
    sizes = jobs.component_size_histogram(spark, data_dir).select(F.sum(F.col("size") * F.col("components"))).first()[0]
    assert sizes == jobs.identity_components(spark, data_dir).count()


def test_edges_and_hubs_match_sql(spark, data_dir, odd_dir):
    from tests.compare import assert_same_rows

    for d in (data_dir, odd_dir):
        assert_same_rows(jobs.identity_edges(spark, d), d, jobs.IDENTITY_EDGES_SQL)
        assert_same_rows(jobs.hub_device_ids(spark, d), d, jobs.HUB_DEVICE_IDS_SQL)


GRAPH_CASES = [
    (jobs.connected_components, jobs.CONNECTED_COMPONENTS_SQL),
    (jobs.join_component_attributes, jobs.JOIN_COMPONENT_ATTRIBUTES_SQL),
    (jobs.example_graph_components, jobs.EXAMPLE_GRAPH_COMPONENTS_SQL),
    (jobs.identity_components, jobs.IDENTITY_COMPONENTS_SQL),
    (jobs.component_size_histogram, jobs.COMPONENT_SIZE_HISTOGRAM_SQL),
    (jobs.identity_vertices, jobs.IDENTITY_VERTICES_SQL),
    (jobs.merged_identity_profiles, jobs.MERGED_IDENTITY_PROFILES_SQL),
    (jobs.identity_components_capped_hubs, jobs.IDENTITY_COMPONENTS_CAPPED_HUBS_SQL),
    (jobs.identity_component_profiles_latest, jobs.IDENTITY_COMPONENT_PROFILES_LATEST_SQL),
]


def test_graph_jobs_match_recursive_sql(spark, data_dir, odd_dir):
    from tests.compare import assert_same_rows

    for job, sql in GRAPH_CASES:
        for d in (data_dir, odd_dir):
            assert assert_same_rows(job(spark, d), d, sql) > 0


def test_a_day_of_links_is_joined_with_labels_once(spark, monkeypatch):
    """The links of a day (made-up ids) are read once for the labels they touch, and not again for the labels they join."""
    plans, store = [], identity.stored
    monkeypatch.setattr(identity, "stored", lambda df, label: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), store(df, label))[1])
    labels = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("e", "e")], "id string, component string")
    lists = spark.createDataFrame([(["b", "c"],), (["d", "c"],), (["f"],)], "ids array<string>")
    after, changes = identity.add_links(labels, lists)
    assert {tuple(r) for r in after.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "a"), ("e", "e"), ("f", "f")}
    assert [tuple(r) for r in changes.collect()] == [("c", "a", 1)]
    assert sum(plan.count("explode(ids") for plan in plans) == 1


def test_vertices_come_from_one_pass_over_the_events(spark):
    """Ids (made up) that lead no event have no tags, and no join brings them in."""
    tagged = spark.createDataFrame([(["a", "b"], [("x", 1), ("x", 1)]), (["a"], [("w", 1)])], "ids array<string>, tags array<struct<tag:string,weight:bigint>>")
    vertices = identity.identity_vertices(tagged)
    assert {r["id"]: [tuple(t) for t in r["tags"]] for r in vertices.collect()} == {"a": [("w", 1), ("x", 2)], "b": []}
    assert "Join" not in vertices._jdf.queryExecution().optimizedPlan().toString()
