"""Graph jobs on a follow chain much longer than the number of rounds they should need."""

from clickgraph.operators.algorithms import hop_distance_to, weakly_connected_components


def chain(spark, n):
    return spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(n - 1)], "follower string, followee string")


def test_components_of_a_long_chain(spark):
    rows = weakly_connected_components(chain(spark, 1000)).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {"0000"}


def test_hops_reach_every_user(spark):
    rows = hop_distance_to(chain(spark, 40), "0039").collect()
    assert {r.user_id: r.hops for r in rows} == {f"{i:04d}": 39 - i for i in range(40)}
