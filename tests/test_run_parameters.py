"""Jobs with other parameters than the defaults, and edges with one very busy user. All rows are made up for the tests."""

from clickgraph.operators.iterate import PlacedEdges, shuffle_partitions
from clickgraph.plans import jobs
from clickgraph.plans import pageview_queries as pq


def test_report_of_another_month(spark, tmp_path):
    name = "dumps/pageviews-20190102-010000.gz"
    lines = [(name, "de Berlin 7 0"), (name, "de Berlin 5 0"), (name, "de Bonn 10 0"), (name, "en London 99 0")]
    spark.createDataFrame(lines, "file_name string, line string").write.parquet(f"{tmp_path}/lines")
    report = jobs.pageview_report_job(
        spark, f"{tmp_path}/lines", f"{tmp_path}/report", "parquet", start="2019-01-01", days=3, threshold=10, domains=["de"]
    )
    assert [tuple(r) for r in report.collect()] == [(12, "Berlin", [0, 12, 0])]


def test_graph_size_job(spark, tmp_path):
    edges = [("a\tb", "part-0"), ("b\tc", "part-0"), ("a\tb", "part-0"), ("broken", "part-0")]
    spark.createDataFrame(edges, "line string, src_file string").write.parquet(f"{tmp_path}/edges")
    assert tuple(jobs.graph_size_job(spark, f"{tmp_path}/edges", f"{tmp_path}/size", "parquet").first()) == (3, 2)


def test_missing_hours_do_not_depend_on_the_time_zone(spark, tables):
    here = pq.missing_hourly_files(spark, tables["sf0.001"]).selectExpr("unix_seconds(hour_start)", "files", "status").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        there = pq.missing_hourly_files(spark, tables["sf0.001"]).selectExpr("unix_seconds(hour_start)", "files", "status").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(here) == sorted(there)


def test_edges_of_a_busy_user_are_split_and_stay_in_place(spark):
    rows = [("hub", f"u{i}") for i in range(2000)] + [(f"u{i}", f"u{i + 1}") for i in range(4000)]
    with shuffle_partitions(spark, 8):
        placed = PlacedEdges(spark.createDataFrame(rows, "src string, dst string"), "src", "dst")
        sizes = placed.edges.selectExpr("spark_partition_id() as p").groupBy("p").count().collect()
        assert max(r["count"] for r in sizes) < 2000
        met = placed.meet(spark.createDataFrame([("hub", 1), ("u5", 2)], "src string, value int"))
        assert met.groupBy("value").count().orderBy("value").collect() == [(1, 2000), (2, 1)]
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            plan = placed.meet(spark.range(9).selectExpr("string(id) as src", "id"))._jdf.queryExecution().sparkPlan().toString()
            full = placed.meet(spark.range(9).selectExpr("string(id) as src", "id"))._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert "InMemoryTableScan" in plan
        edges_side = full[: full.index("InMemoryTableScan")].splitlines()
        assert "Exchange" not in "".join(edges_side[-3:])
        placed.release()
