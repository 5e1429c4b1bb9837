"""Fitting gradient-boosted trees on named number columns."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with the ``features`` as one vector column of that name."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(rows)


class BoostedTrees:
    """A fitted model; data with one class only gives that class as a constant."""

    def __init__(self, rows: DataFrame, features: list[str], label: str = "label", rounds: int = 20, depth: int = 3):
        self._features = features
        self._model: GBTClassificationModel | None = None
        low, high = rows.agg(F.min(label), F.max(label)).first()
        self._constant = float(low or 0)
        if low != high:
            trees = GBTClassifier(labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7, cacheNodeIds=False)
            self._model = trees.fit(assemble(rows, features).select(label, "features"))

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the probability of label 1 in column ``name``."""
        if self._model is None:
            return rows.withColumn(name, F.lit(self._constant))
        scored = self._model.transform(assemble(rows, self._features))
        return scored.withColumn(name, vector_to_array("probability")[1]).select(*rows.columns, name)
