"""Held-out accuracy and edge cases of the potential regression."""

from __future__ import annotations

import numpy as np
from conftest import data_root

from pitchgraph.plans.potential import predict_player_potential, with_predictions

SCHEMA = "iri string, split string, potential long, overall long, age long, physic long, mentality_composure long"


def test_held_out_error_is_near_that_of_a_line_through_overall(spark):
    got = predict_player_potential(spark, f"{data_root()}/sf0.01")
    rating = got.join(players(spark), "iri").toPandas()
    assert np.isfinite(rating.predicted).all()
    rating = rating.dropna(subset=["overall", "potential"])
    train, test = (rating[rating.split == s].astype({"overall": float, "potential": float}) for s in ("train", "test"))
    line = np.polyval(np.polyfit(train.overall, train.potential, 1), test.overall)
    error = [np.sqrt(np.mean((x - test.potential) ** 2)) for x in (test.predicted, line)]
    assert error[0] <= 1.05 * error[1]


def players(spark):
    from pitchgraph.plans.graph import player_attribute_table

    return player_attribute_table(spark, f"{data_root()}/sf0.01").select("iri", "overall")


def test_potential_of_test_players_changes_no_prediction(spark):
    rows = [(f"p{i}", "train" if i % 3 else "test", 60 + i % 20, 55 + i % 17, 18 + i % 15, None, i % 7 or None) for i in range(90)]
    blind = [(r[0], r[1], r[2] if r[1] == "train" else None, *r[3:]) for r in rows]
    got, again = (dict(with_predictions(spark.createDataFrame(x, SCHEMA)).select("iri", "predicted").collect()) for x in (rows, blind))
    assert all(abs(got[k] - again[k]) < 1e-6 for k in got)


def test_no_training_players(spark):
    row = [("p", None, 70, None, None, None, None)]
    assert with_predictions(spark.createDataFrame(row, SCHEMA)).first()["predicted"] == 0.0
