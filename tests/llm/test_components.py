from accessflow.llm import components


def test_rows_per_node_are_not_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "node long, root long")
    for step in (components._hang_larger, components._hang_smaller):
        plan = step(links)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_a_chain_gets_its_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 10)}, 21: 20}
