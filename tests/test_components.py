"""The search for connected components."""

from clickgraph.operators.components import _star, connected_components


def test_links_of_a_busy_node_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    # Nine links in ten lead to node 0.
    links = spark.range(1, 300_001, numPartitions=8).selectExpr("id as a", "if(id % 10 = 0, id - 1, 0) as b")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        step = _star(links, large=True)
        assert len(step.toArrow()) == 300_000
        assert "skew=true" in step._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def test_components_of_a_star_and_a_chain(spark):
    rows = [(5, i) for i in range(6, 40)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(rows, "x long, y long")).collect()))
    assert found == {**{i: 5 for i in range(5, 40)}, **{i: 100 for i in range(100, 141)}}
