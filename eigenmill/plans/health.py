"""Disease classification from patient exam data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.operators import trees
from eigenmill.operators.evaluation import with_threshold_metrics
from eigenmill.operators.features import (
    SPLIT,
    derive_features,
    train_test_split,
    get_train_rows,
)
from eigenmill.operators.imputation import fit_imputer
from eigenmill.session import run_concurrently
from eigenmill.sources.tables import load_table

__all__ = ["diagnose_disease", "evaluate_disease_classifier"]

KEY = "exam_id"
LABEL = "diseased"
FEATURES = (
    "age_years",
    "sex",
    "smoker",
    "bmi",
    "systolic_bp",
    "glucose",
    "cholesterol",
    "resting_pulse",
)
METHODS = ("tree", "forest", "boosting")

# Encode categorical columns as integers. A blood pressure of 0 is a failed reading, so treat it as missing.
NUMERIC_FEATURE_EXPRS = {
    "sex": "CASE lower(trim(sex)) WHEN 'f' THEN 0 WHEN 'm' THEN 1 END",
    "smoker": "int(smoker)",
    "systolic_bp": "nullif(systolic_bp, 0)",
}


def diagnose_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each exam's disease probability with a decision tree, a random forest and boosted trees.

    The models are fitted on the labelled training exams. Missing values are imputed with the training mean.
    """
    scored, training_set = _load_exams(spark, data_dir)
    classifiers = run_concurrently(
        spark, *(partial(trees.classify, training_set, method) for method in METHODS)
    )
    for method, classifier in zip(METHODS, classifiers):
        scored = classifier.with_probability(scored, True, method)
    predictions = scored.unpivot(
        [KEY, SPLIT, LABEL], list(METHODS), "method", "probability"
    )
    return predictions.select(
        KEY,
        "method",
        SPLIT,
        LABEL,
        "probability",
        (F.col("probability") > 0.5).alias("predicted"),
    )


def evaluate_disease_classifier(
    spark: SparkSession, data_dir: str, method: str = "forest"
) -> DataFrame:
    """Compute true and false positives at each probability threshold, for the train and test splits."""
    exams, training_set = _load_exams(spark, data_dir)
    scored = trees.classify(training_set, method).with_probability(
        exams.filter(F.col(LABEL).isNotNull()), True, "probability"
    )
    return with_threshold_metrics(
        scored.select(KEY, SPLIT, LABEL, "probability"), "probability", LABEL, SPLIT
    )


def _load_exams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, trees.TrainingSet]:
    """Return all exams with their split and imputed numeric features, and the labelled training set."""
    exams = train_test_split(
        derive_features(
            load_table(spark, data_dir, "patient_exams"), NUMERIC_FEATURE_EXPRS
        ),
        KEY,
    )
    imputed_df = fit_imputer(get_train_rows(exams), FEATURES).transform(exams)
    return imputed_df, trees.build_training_set(
        get_train_rows(imputed_df), KEY, FEATURES, LABEL
    )
