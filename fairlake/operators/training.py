"""Training on Spark: feature views, a standardising random-forest pipeline, cross-validation and a seeded search.

The forest is a :class:`Forest`, whose fitted model is one of MLlib's, inside a ``Pipeline`` that assembles and standardises the
features, so the scaler is refitted on exactly the rows each model trains on. Rows stay on the executors; only
fitted models, counts and scores reach the driver. Settings use the familiar scikit-learn names and are mapped
to MLlib parameters by :func:`forest_params`.
"""

from __future__ import annotations

import functools
import json
import math
import operator
import random
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairlake.operators.forest_growth import SAVED_NODES, Growth, grow_forest, saved_nodes
from fairlake.operators.forest_scoring import FittedForest, score_rows
from fairlake.sources.catalog import shared_dir


# --- feature views ---------------------------------------------------------------------------------------------

def assemble_arrays(df: DataFrame, features: Sequence[str], label: str, handle_invalid: str = "skip",
                    key: str = "row_id") -> DataFrame:
    """One array of double features per row and the label as a double.

    ``handle_invalid='skip'`` drops rows with a NULL feature; ``'error'`` fails the job on the first one.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="__v", handleInvalid=handle_invalid)
    out = assembler.transform(df.select(key, *features, label))
    return out.select(key, vector_to_array("__v").alias("features"), F.col(label).cast("double").alias("label"))


def standardize_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Centre each column and divide by its population deviation over non-NULL values; a constant column gives
    0.0 and NULL stays NULL. The statistics are one aggregate row, applied as literals in a projection."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features]).first()
    scaled = {}
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        x = F.col(c).cast("double")
        if mean is None:
            scaled[c] = F.lit(None).cast("double")
        elif not sd:
            scaled[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled[c] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(scaled)


# --- forest settings -------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings under their scikit-learn names."""

    n_estimators: int = 100
    max_depth: int = 8
    max_features: str = "sqrt"
    bootstrap: bool = True
    criterion: str = "gini"
    min_samples_split: int = 2
    min_samples_leaf: int = 1


def features_per_split(max_features: str, n_features: int) -> int:
    """Features tried at each split: the floor of the square root or logarithm of their number, at least 1."""
    return max(1, int({"sqrt": math.sqrt, "log2": math.log2}.get(max_features, int)(n_features)))


def forest_params(s: ForestSettings, n_features: int) -> dict:
    """Map settings to MLlib.

    ``max_features`` becomes an explicit count (floor of sqrt or log2 of the feature count, at least 1).
    MLlib has no minimum split size; a node needs ``min_samples_split`` rows to split, and each child at least
    ``min_samples_leaf``, so the closest constraint is ``max(leaf, ceil(split / 2))`` rows per child.
    """
    return {
        "numTrees": int(s.n_estimators),
        "maxDepth": int(s.max_depth),
        "featureSubsetStrategy": str(features_per_split(s.max_features, n_features)),
        "bootstrap": bool(s.bootstrap),
        "impurity": s.criterion,
        "minInstancesPerNode": int(max(s.min_samples_leaf, math.ceil(s.min_samples_split / 2))),
    }


# Search space of the tuning runs (ranges are inclusive).
SEARCH_SPACE = {
    "n_estimators": (50, 300),
    "max_depth": (1, 10),
    "max_features": ("sqrt", "log2"),
    "bootstrap": (True, False),
    "criterion": ("gini", "entropy"),
    "min_samples_split": (2, 10),
    "min_samples_leaf": (1, 10),
}


def draw_settings(n_trials: int, seed: int = 42) -> list[ForestSettings]:
    """Seeded random search: ``n_trials`` settings drawn uniformly from :data:`SEARCH_SPACE`."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        out.append(ForestSettings(
            n_estimators=rng.randint(*SEARCH_SPACE["n_estimators"]),
            max_depth=rng.randint(*SEARCH_SPACE["max_depth"]),
            max_features=rng.choice(SEARCH_SPACE["max_features"]),
            bootstrap=rng.choice(SEARCH_SPACE["bootstrap"]),
            criterion=rng.choice(SEARCH_SPACE["criterion"]),
            min_samples_split=rng.randint(*SEARCH_SPACE["min_samples_split"]),
            min_samples_leaf=rng.randint(*SEARCH_SPACE["min_samples_leaf"]),
        ))
    return out


# --- fitting and scoring ---------------------------------------------------------------------------------------

class ForestModel(RandomForestClassificationModel):
    """A fitted forest that wraps its trees for Python only when asked; for a small fit, wrapping takes longer than fitting."""

    trees = property(RandomForestClassificationModel.trees.func)
    #: The same trees for :func:`score`.
    fitted: FittedForest


class Forest(RandomForestClassifier):
    """MLlib's forest for labels 0 and 1 and a given number of features per split, grown by :mod:`fairlake.operators.forest_growth`."""

    def _fit(self, dataset: DataFrame) -> ForestModel:
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1.0)
        growth = Growth(self.getNumTrees(), self.getMaxDepth(), int(self.getFeatureSubsetStrategy()), self.getBootstrap(), self.getImpurity(),
                        self.getMinInstancesPerNode(), self.getMaxBins(), self.getSeed())
        trees, edges = grow_forest(dataset, self.getFeaturesCol(), self.getLabelCol(), weight, growth)
        return self._copyValues(self._model(dataset.sparkSession, trees, edges))

    def _model(self, spark: SparkSession, trees: list, edges: list) -> ForestModel:
        """The trees as a model of MLlib: written as it saves forests, read by it, and removed again."""
        path = f"{shared_dir(spark)}/grown-{uuid.uuid4().hex}"
        about = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "paramMap": {}, "defaultParamMap": {"impurity": self.getImpurity()}}
        forest = about | {"class": "org.apache.spark.ml.classification.RandomForestClassificationModel", "uid": self.uid,
                          "numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
        tree = about | {"class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel"}
        nodes = [(i, node) for i, levels in enumerate(trees) for node in saved_nodes(levels, edges, self.getImpurity())]
        spark.createDataFrame([(json.dumps(forest),)], "value string").coalesce(1).write.text(f"{path}/metadata")
        members = [(i, json.dumps(tree | {"uid": f"{self.uid}_{i}"}), 1.0) for i in range(len(trees))]
        spark.createDataFrame(members, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes, SAVED_NODES, verifySchema=False).coalesce(1).write.parquet(f"{path}/data")
        model = ForestModel(spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(path))
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        model.fitted = FittedForest((i, n[0], *n[6:8], n[8][0], *(n[8][1] or [0.0]), *n[3]) for i, n in nodes)
        return model


def forest_pipeline(features: Sequence[str], label: str, settings: ForestSettings, weight: str | None = "weight",
                    seed: int = 42, max_bins: int = 128) -> Pipeline:
    """Assemble (skipping rows with a NULL feature), standardise, then fit the forest."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="__raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    forest = Forest(featuresCol="__features", labelCol=label, seed=seed, maxBins=max_bins, **forest_params(settings, len(features)))
    if weight:
        forest.setWeightCol(weight)
    return Pipeline(stages=[assembler, scaler, forest])


def fit_forest(train: DataFrame, features: Sequence[str], label: str, settings: ForestSettings,
               weight: str | None = "weight", seed: int = 42) -> PipelineModel:
    return forest_pipeline(features, label, settings, weight, seed).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Predicted class and probability of class 1 for every row without a NULL feature."""
    return score_rows(standardized(model, df), "__x", model.stages[-1].fitted, keep)


def standardized(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Every row without a NULL feature, with the array ``__x`` of its features as the model's forest takes them."""
    rows = functools.reduce(lambda out, stage: stage.transform(out), model.stages[:-1], df)
    return rows.withColumn("__x", vector_to_array("__features"))


def score_all(model: PipelineModel, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Like :func:`score`, but rows with a NULL feature stay, with a NULL prediction and probability."""
    gap = functools.reduce(operator.or_, (F.col(c).isNull() for c in features))
    unscored = df.where(gap).select(*keep, F.lit(None).cast("long").alias("prediction"), F.lit(None).cast("double").alias("probability"))
    return score(model, df.where(~gap), keep).unionByName(unscored)


def fold_accuracy(model: PipelineModel, held_out: DataFrame, label: str) -> tuple[int, float | None]:
    """Rows and unweighted accuracy of a model on held-out rows; a row that cannot be scored is not right."""
    n = held_out.count()
    right = score(model, held_out, [label]).where(F.col("prediction") == F.col(label)).count()
    return n, right / n if n else None


def cross_validate(rows: DataFrame, features: Sequence[str], label: str, settings: ForestSettings, fold: str = "fold",
                   weight: str | None = "weight", k: int = 5, seed: int = 42) -> list[tuple[int, int, float]]:
    """Fit on k−1 folds and score the remaining one, for each fold: ``[(fold, rows, accuracy)]``."""
    out = []
    for f in range(k):
        model = fit_forest(rows.where(F.col(fold) != f), features, label, settings, weight, seed)
        out.append((f, *fold_accuracy(model, rows.where(F.col(fold) == f), label)))
    return out


@dataclass
class Trial:
    trial: int
    settings: ForestSettings
    cv_accuracy: float | None
    status: str
    started_at: float
    ended_at: float
    error: str | None = None


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Highest cv_accuracy among finished trials; ties go to the lowest trial number."""
    done = [t for t in trials if t.status == "FINISHED" and t.cv_accuracy is not None]
    if not done:
        raise RuntimeError("no trial finished")
    return max(done, key=lambda t: (t.cv_accuracy, -t.trial))


# --- saving and loading ----------------------------------------------------------------------------------------

def model_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a model on shared storage."""
    return f"{shared_dir(spark)}/models/{name}-{int(time.time())}-{uuid.uuid4().hex[:8]}"


def save_model(model: PipelineModel, path: str, examples: DataFrame, features: Sequence[str],
               settings: ForestSettings | None = None) -> str:
    """Save the model once, with its input schema and five example input rows beside it; returns ``path``.

    The path must be new: an existing model is never silently replaced, and write errors propagate.
    """
    spark = examples.sparkSession
    model.write().save(f"{path}/model")
    schema = T.StructType([examples.schema[c] for c in features])
    meta = {"input_schema": json.loads(schema.json()), "features": list(features),
            "settings": asdict(settings) if settings else None}
    spark.createDataFrame([(json.dumps(meta),)], "signature string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/signature")
    examples.select(*features).limit(5).coalesce(1).write.mode("errorifexists").parquet(f"{path}/input_example")
    return path


def load_model(path: str) -> PipelineModel:
    model = PipelineModel.load(f"{path}/model")
    model.stages[-1].fitted = FittedForest(saved_trees(SparkSession.active(), path))
    return model


def saved_trees(spark: SparkSession, path: str) -> list[tuple]:
    """The nodes of a saved forest, as :class:`FittedForest` takes them; a fitted model, so small whatever it was trained on."""
    n = F.col("nodeData")
    return [tuple(r) for r in spark.read.parquet(f"{path}/model/stages/*_Forest_*/data").select(
        "treeID", n["id"], n["leftChild"], n["rightChild"], n["split"]["featureIndex"],
        F.coalesce(F.try_element_at(n["split"]["leftCategoriesOrThreshold"], F.lit(1)), F.lit(0.0)), n["impurityStats"][0], n["impurityStats"][1]).collect()]


def load_signature(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/signature").first()[0])


def load_examples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/input_example")
