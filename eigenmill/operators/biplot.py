"""Data for a biplot (Gabriel 1971), which shows samples as points and features as arrows on two components."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import linear
from eigenmill.functions.numeric import TIE_TOLERANCE, safe_divide
from eigenmill.operators.pca import PcaModel
from eigenmill.sources.tables import create_local_df

# Distance of a label from the origin, as a multiple of its arrow's length.
LABEL_OFFSET = 1.15


def biplot_points(
    model: PcaModel, df: DataFrame, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Add `x` and `y`: the two component scores, each divided by its range without shifting."""
    _loading_vectors(model, x, y)
    scores = model.transform(df)
    x_range, y_range = scores.selectExpr(
        f"max({x}) - min({x})", f"max({y}) - min({y})"
    ).first()
    scaled_cols = {
        "x": F.try_divide(x, F.lit(x_range)),
        "y": F.try_divide(y, F.lit(y_range)),
    }
    return scores.withColumns(scaled_cols).drop(*model.names)


def biplot_arrows(
    spark: SparkSession, model: PcaModel, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Return each feature's arrow tip, label position and label. The label includes its loading on the x axis."""
    rows = (
        (
            feature,
            index,
            dx,
            dy,
            LABEL_OFFSET * dx,
            LABEL_OFFSET * dy,
            f"{feature} ({dx:.2f})",
        )
        for index, (feature, (dx, dy)) in enumerate(
            _loading_vectors(model, x, y).items()
        )
    )
    return create_local_df(
        spark,
        rows,
        "feature string, feature_index int, x double, y double, label_x double, label_y double, label string",
    )


def arrow_geometry(
    spark: SparkSession, model: PcaModel, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Return each arrow's length (the feature's importance in the plane), angle and nearest axis."""
    rows = []
    for feature, (dx, dy) in _loading_vectors(model, x, y).items():
        length = math.hypot(dx, dy)
        angle = math.degrees(math.atan2(dy, dx))
        direction = (
            180.0 if angle == -180 else angle,
            x if abs(dx) >= abs(dy) - TIE_TOLERANCE else y,
        )
        rows.append((feature, length, *(direction if length else (None, None))))
    schema = (
        "feature string, arrow_length double, angle_degrees double, nearest_axis string"
    )
    return create_local_df(spark, rows, schema)


def arrow_similarity(
    spark: SparkSession, model: PcaModel, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """For each feature pair, return the cosine similarity of their arrows and the correlation it approximates."""
    loadings = _loading_vectors(model, x, y)
    correlation = model.correlation
    std = model.scaler.std
    rows = []
    for a, b in combinations(sorted(loadings), 2):
        (ax, ay), (bx, by) = loadings[a], loadings[b]
        i = model.features.index(a)
        j = model.features.index(b)
        cosine = safe_divide(ax * bx + ay * by, math.hypot(ax, ay) * math.hypot(bx, by))
        rows.append((a, b, cosine, correlation[i, j] if std[i] and std[j] else None))
    return create_local_df(
        spark,
        rows,
        "feature_a string, feature_b string, cosine double, correlation double",
    )


def sample_alignment(
    model: PcaModel, df: DataFrame, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Add each row's dot product with every loading vector (`alignments`), the largest one, and its feature."""
    alignments = F.array(
        *(linear([x, y], loading) for loading in _loading_vectors(model, x, y).values())
    )
    when_clauses = (
        f"WHEN alignments[{i}] >= top_alignment - {TIE_TOLERANCE}D THEN {i}"
        for i in range(len(model.features))
    )
    return (
        model.transform(df)
        .withColumn("alignments", alignments)
        .withColumn("top_alignment", F.array_max("alignments"))
        .withColumn(
            "top_feature",
            F.get(
                F.lit(list(model.features)),
                F.expr(f"CASE {' '.join(when_clauses)} END"),
            ),
        )
        .drop(*model.names)
    )


def _loading_vectors(model: PcaModel, x: str, y: str) -> dict[str, tuple[float, float]]:
    """Return each feature's (x, y) loadings. Raises `SchemaError` unless the model retains both components."""
    return dict(
        zip(model.features, zip(model.axis(x).tolist(), model.axis(y).tolist()))
    )
