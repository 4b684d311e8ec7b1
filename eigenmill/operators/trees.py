"""Decision trees, random forests and gradient boosting, trained with MLlib on scalar feature columns."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml import PredictionModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    all_finite,
    column,
    linear,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.operators.linear import PREDICTED
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import collect_bounded, create_local_df

MAX_CLASSES = 100

_VECTOR = "_features"
_LABEL = "_label"
_OUTPUT = "_prediction"
_COMMON_PARAMS = {
    "featuresCol": _VECTOR,
    "labelCol": _LABEL,
    "predictionCol": _OUTPUT,
    "seed": settings.SEED,
}
_CLASSIFIERS = {
    "tree": (DecisionTreeClassifier, {"maxDepth": 7, "minInstancesPerNode": 20}),
    "forest": (
        RandomForestClassifier,
        {"numTrees": 20, "maxDepth": 7, "minInstancesPerNode": 5},
    ),
    "boosting": (GBTClassifier, {"maxIter": 20, "maxDepth": 2, "stepSize": 0.4}),
}
_MIN_TASK_ROWS = 10_000
_SPLIT_CONDITION_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class TrainingSet:
    """Complete rows, checkpointed in an order that depends only on their keys and the number of shuffle partitions.

    MLlib draws bootstrap samples and split candidates by row position, so this order makes a fit reproducible
    across file layouts and executor failures. Changing the partition count is like changing the seed. A training
    set can be reused by any number of models.
    """

    features: tuple[str, ...]
    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class TreeModel:
    """A fitted regression tree or tree ensemble."""

    features: tuple[str, ...]
    fitted: PredictionModel

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the prediction column. Rows must have no missing features."""
        scored_df = self.fitted.transform(_with_feature_vector(df, self.features))
        return scored_df.drop(_VECTOR).withColumnRenamed(_OUTPUT, output)

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the total impurity reduction."""
        return dict(
            zip(self.features, self.fitted.featureImportances.toArray().tolist())
        )


class RegressionTree(TreeModel):
    """A single regression tree whose leaves are numbered from left to right and can be exported as rules."""

    def with_leaves(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the prediction and `leaf_id` columns."""
        leaf_model = TreeModel(
            self.features, self.fitted.copy({self.fitted.leafCol: "_leaf"})
        )
        return (
            leaf_model.transform(df, output)
            .withColumn("leaf_id", F.col("_leaf").cast("int"))
            .drop("_leaf")
        )

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return each leaf's prediction and decision rule, as a SQL predicate with the tightest bounds on its path."""
        rules, path = [], []
        for line in self.fitted.toDebugString.splitlines()[1:]:
            depth = len(line) - len(line.lstrip()) - 2
            if condition := _SPLIT_CONDITION_PATTERN.search(line):
                path[depth:] = [condition.groups()]
            else:
                bounds = {
                    (int(index), op): threshold for index, op, threshold in path[:depth]
                }
                predicates = [
                    f"{quote(self.features[i])} {op} {threshold}"
                    for (i, op), threshold in sorted(bounds.items())
                ]
                rules.append(
                    (
                        len(rules),
                        " AND ".join(predicates) or "true",
                        float(line.split()[-1]),
                    )
                )
        return create_local_df(
            spark, rules, f"leaf_id int, rule string, {PREDICTED} double"
        )


class BoostedTrees(TreeModel):
    """A gradient-boosted ensemble in which each tree is fitted to the residuals of the previous trees."""

    def with_stages(self, df: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Add a staged prediction column `after_<n>` for each stage, using only the first n trees."""
        trees = self.fitted.trees[: max(stages)]
        weights = self.fitted.treeWeights
        tree_cols = [f"_tree{i}" for i in range(len(trees))]
        scored_df = _with_feature_vector(df, self.features)
        for tree, tree_col in zip(trees, tree_cols):
            scored_df = (
                tree.setFeaturesCol(_VECTOR)
                .setPredictionCol(tree_col)
                .transform(scored_df)
            )
        staged_predictions = {
            f"after_{n}": linear(tree_cols[:n], weights[:n]) for n in stages
        }
        return scored_df.withColumns(staged_predictions).drop(_VECTOR, *tree_cols)


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted classifier and its classes in ascending order. `fitted` is None if there is only one class."""

    features: tuple[str, ...]
    classes: tuple[Any, ...]
    fitted: PredictionModel | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, one per class, and the most probable class as `predicted`."""
        if self.fitted is None:
            return df.withColumns(
                {"probabilities": F.lit([1.0]), PREDICTED: F.lit(self.classes[0])}
            )
        return self.fitted.transform(_with_feature_vector(df, self.features)).select(
            *map(quote, df.columns),
            vector_to_array(F.col("_probability")).alias("probabilities"),
            F.get(F.lit(list(self.classes)), F.col(_OUTPUT).cast("int")).alias(
                PREDICTED
            ),
        )

    def with_probability(self, df: DataFrame, label: Any, output: str) -> DataFrame:
        """Add only the probability of class `label`, which is 0 if the class was not seen in training."""
        is_known_class = label in self.classes
        probability = (
            F.get("probabilities", self.classes.index(label))
            if is_known_class
            else F.lit(0.0)
        )
        return self.transform(df).select(
            *map(quote, df.columns), probability.alias(output)
        )


def build_training_set(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> TrainingSet:
    """Build a training set from rows with finite features and a non-null target.

    Rows that share a `key` must be identical. Input that was just grouped by `key` is not shuffled again.
    """
    require_numeric(df, features)
    require_columns(df, [key, target])
    valid_df = df.filter(all_finite(features) & column(target).isNotNull())
    partitioned_df = valid_df.repartition(
        settings.get_shuffle_partitions(df.sparkSession), column(key)
    )
    # Spark only eliminates a redundant repartition if the partition key is still in the output.
    select_exprs = (
        *map(quote, dict.fromkeys([key, *features])),
        f"{quote(target)} AS {_LABEL}",
    )
    checkpointed_df = checkpoint(
        partitioned_df.sortWithinPartitions(column(key)).selectExpr(*select_exprs)
    )
    if not (n_rows := checkpointed_df.count()):
        raise FitError("there are no rows to fit")
    assembled_df = _with_feature_vector(
        checkpointed_df.coalesce(math.ceil(n_rows / _MIN_TASK_ROWS)), features
    )
    return TrainingSet(tuple(features), assembled_df.select(_VECTOR, _LABEL), n_rows)


def tree_regression(
    data: TrainingSet, max_depth: int = 5, max_bins: int = 64, min_leaf_rows: int = 1
) -> RegressionTree:
    """Fit a regression tree with threshold splits. Each leaf predicts the mean target of its training rows."""
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf_rows,
        **_COMMON_PARAMS,
    )
    return RegressionTree(data.features, estimator.fit(data.rows))


def random_forest_regression(
    data: TrainingSet,
    n_trees: int = 20,
    max_depth: int = 7,
    max_bins: int = 32,
    min_leaf_rows: int = 5,
    feature_fraction: float = 0.6,
) -> TreeModel:
    """Fit a random forest, averaging trees trained on bootstrap samples with a random feature subset per split."""
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy=str(float(feature_fraction)),
        **_COMMON_PARAMS,
    )
    return TreeModel(data.features, estimator.fit(data.rows))


def boosted_regression(
    data: TrainingSet,
    n_trees: int = 20,
    max_depth: int = 3,
    max_bins: int = 64,
    rate: float = 0.5,
    subsample: float = 1.0,
) -> BoostedTrees:
    """Fit gradient-boosted trees (Friedman 2001). Each tree after the first is scaled by the learning rate `rate`.

    Split finding uses histograms with `max_bins` bins, and each tree is trained on a random `subsample` fraction
    of the rows.
    """
    # Halve the rate because MLlib fits each tree to twice the residuals, the gradient of the squared error.
    estimator = GBTRegressor(
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=rate / 2,
        subsamplingRate=subsample,
        **_COMMON_PARAMS,
    )
    return BoostedTrees(data.features, estimator.fit(data.rows))


def classify(
    data: TrainingSet,
    method: Literal["tree", "forest", "boosting"],
    max_classes: int = MAX_CLASSES,
    **params: Any,
) -> TreeClassifier:
    """Fit a classifier on a label of any type with up to `max_classes` classes, or two for boosting.

    `params` are passed to the MLlib estimator.
    """
    classes = sorted(
        row[0]
        for row in collect_bounded(
            data.rows.select(_LABEL).distinct(), max_classes, "classes"
        )
    )
    if len(classes) == 1:
        return TreeClassifier(data.features, tuple(classes), None)
    if method == "boosting" and len(classes) > 2:
        raise FitError(f"boosting separates two classes, but there are {len(classes)}")
    class_index = (F.array_position(F.lit(classes), F.col(_LABEL)) - 1).cast("double")
    label = class_index.alias(
        _LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    )
    estimator_cls, defaults = _CLASSIFIERS[method]
    estimator = estimator_cls(**{**_COMMON_PARAMS, **defaults, **params})
    model = (
        estimator.setProbabilityCol("_probability")
        .setRawPredictionCol("_raw")
        .fit(data.rows.select(_VECTOR, label))
    )
    return TreeClassifier(data.features, tuple(classes), model)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    require_numeric(df, features)
    feature_array = F.expr(
        f"array({', '.join(f'double({quote(name)})' for name in features)})"
    )
    return df.withColumn(_VECTOR, array_to_vector(feature_array))
