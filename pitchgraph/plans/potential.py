"""Predicts players' potential from their other facts with a ridge regression."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchgraph.plans.graph import load_graph_ntriples, player_attributes, player_groups

FACTS = ["overall", "age", "physic", "mentality_composure"]
#: Penalty on standardised weights; small, it only keeps facts that repeat one another apart.
PENALTY = 1e-4


def with_predictions(players: DataFrame) -> DataFrame:
    """Adds ``predicted`` to players with FACTS, ``potential`` and ``split``.

    The model learns from players of split ``train`` that state a potential.  A missing fact
    counts as the training mean, and as a fact of its own.  Without training players, all
    predictions are 0.
    """
    train = F.col("split").eqNullSafe("train") & F.col("potential").isNotNull()
    known = players.where(train).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in FACTS]).first()
    if not known["n"]:
        return players.withColumn("predicted", F.lit(0.0))
    numbers = {f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(float(known[c] or 0))) for c in FACTS}
    missing = {f"_no_{c}": F.col(c).isNull().cast("double") for c in FACTS}
    growth = {"_young": F.col("_age") * F.col("_age"), "_young_talent": F.col("_age") * F.col("_overall")}
    inputs = [*numbers, *missing, *growth]
    ready = players.withColumns(numbers | missing).withColumns(growth)
    ready = VectorAssembler(inputCols=inputs, outputCol="_features").transform(ready)
    model = LinearRegression(featuresCol="_features", labelCol="potential", predictionCol="predicted", regParam=PENALTY)
    return model.fit(ready.where(train)).transform(ready).drop(*inputs, "_features")


def predict_player_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted potential of every player season in the graph, learnt from training players only."""
    triples = load_graph_ntriples(spark, data_dir)
    players = player_attributes(triples).join(player_groups(triples).select("iri", "split"), "iri", "left")
    return with_predictions(players).select("iri", "split", "potential", "predicted")
