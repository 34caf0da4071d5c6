from pyspark.sql import functions as F

from clickgraph.operators.algorithms import label_propagation
from clickgraph.operators.bow_tie import bow_tie_regions
from clickgraph.operators.iterate import PlacedEdges
from clickgraph.operators.numbering import numbered_graph

LINES = [("b", "10"), ("b", "10"), ("10", "9"), ("é", "b"), ("9", "9")]


def graph(spark, lines=LINES):
    return spark.createDataFrame(lines, "follower string, followee string")


def test_numbers_follow_the_byte_order_of_ids(spark):
    with numbered_graph(graph(spark)) as g:
        users = [r.name for r in g.users.orderBy("user_id").collect()]
        assert users == ["10", "9", "b", "é"]
        named = g.named(g.edges, "follower", "followee").collect()
        assert sorted(map(tuple, named)) == sorted(LINES)


def test_rounds_do_not_sort_the_edges_again(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        placed = PlacedEdges(spark.range(1000).select((F.col("id") % 50).alias("src"), F.col("id").alias("dst")), "src", "dst")
        assert placed.edges.count() == 1000
        met = placed.meet(spark.range(50).select(F.col("id").alias("src")))
        plan = met._jdf.queryExecution().executedPlan().toString()
        assert "Sort [" not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        placed.release()
    finally:
        spark.conf.set(key, before)


def test_first_labels_are_the_smallest_neighbours(spark):
    rows = label_propagation(graph(spark), rounds_to_run=1).collect()
    assert {r.user_id: r.label for r in rows} == {"10": "9", "9": "10", "b": "10", "é": "b"}


def test_bow_tie_of_no_edges(spark):
    assert bow_tie_regions(graph(spark, [])).collect() == []
