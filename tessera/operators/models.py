"""MLlib models: random forest on area features, with folds and importances.

Fits are distributed MLlib jobs; only the fitted model (a few trees) and
per-feature importances are small enough to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING = -1.0e15
"""Stand-in for a missing feature: below any real value, so a tree can split missing rows off."""


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector with NULL kept as a distinct low value instead of dropping the row."""
    filled = df.withColumns({f"_f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features})
    vec = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out, handleInvalid="keep")
    return vec.transform(filled).drop(*[f"_f_{c}" for c in features])


def random_forest(num_trees: int = 10, max_depth: int = 15, seed: int = 7) -> RandomForestClassifier:
    """10 trees, Gini impurity, bootstrap samples, sqrt features per split."""
    return RandomForestClassifier(numTrees=num_trees, impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt",
                                  maxDepth=max_depth, minInstancesPerNode=1, seed=seed, labelCol="label",
                                  featuresCol="features")


def fit_forest(train: DataFrame, seed: int = 7) -> RandomForestClassificationModel:
    return random_forest(seed=seed).fit(train)


def predict(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Model output with ``p1``, the probability of label 1."""
    out = model.transform(rows)
    return out.withColumn("p1", vector_to_array("probability")[1])


def feature_importances(model: RandomForestClassificationModel, features: Sequence[str], spark) -> DataFrame:
    """Features ranked by the forest's importance (model-sized, built on the driver)."""
    rows = [(name, float(model.featureImportances[i])) for i, name in enumerate(features)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
