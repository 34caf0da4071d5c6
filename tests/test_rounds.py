"""How much work iterative graph jobs do in their late rounds."""

import pytest
from clickgraph.operators.algorithms import core_numbers
from clickgraph.operators.iterate import PlacedEdges, Rounds


@pytest.fixture
def rounds_run(monkeypatch):
    """The frames that a job wrote round by round."""
    written = []
    materialize = Rounds.materialize

    def counted(self, df, summary):
        written.append(df.columns)
        return materialize(self, df, summary)

    monkeypatch.setattr(Rounds, "materialize", counted)
    return written


def test_late_core_rounds_ask_only_neighbours_of_users_that_fell(spark, monkeypatch):
    asked = []
    meet = PlacedEdges.meet

    def counted(self, values):
        asked.append(values.count())
        return meet(self, values)

    monkeypatch.setattr(PlacedEdges, "meet", counted)
    # Along a path, values fall from the ends inwards; a clique of five keeps its own.
    path = [(f"p{i:02}", f"p{i + 1:02}") for i in range(12)]
    clique = [(f"c{i}", f"c{j}") for i in range(5) for j in range(i)]
    edges = spark.createDataFrame(path + clique, "follower string, followee string")
    found = {r.user_id: r.core for r in core_numbers(edges).collect()}
    assert found == {**{u: 1 for p in path for u in p}, **{f"c{i}": 4 for i in range(5)}}
    assert asked[:3] == [18, 18, 18] and max(asked[3:]) <= 2
