"""Feature engineering for the listings: derived features, log transforms, encodings, train/test split and export."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import null_if_negative
from eigenmill.functions.sampling import TEST, TRAIN, assign_fold
from eigenmill.functions.text import normalise_label
from eigenmill.operators import encoding, features
from eigenmill.operators.preparation import (
    OrdinalColumn,
    fit_preprocessing,
    log_transform,
    save_preprocessed,
)
from eigenmill.plans.cars.inputs import (
    CONDITION_ORDER,
    KEY,
    LOG_PRICE,
    NUMERIC_COLUMNS,
    PREDICTORS,
    PRICE,
    load_numeric_columns,
    load_listings,
    priced,
)
from eigenmill.sources.storage import Folder, cached

__all__ = [
    "derive_features",
    "export_prepared_csv",
    "log_transform_skewed",
    "one_hot_encode",
    "ordinal_encode",
    "prepare_regression_table",
    "target_encode_out_of_fold",
    "train_test_split",
]

CONDITION = OrdinalColumn("condition_grade", CONDITION_ORDER, "condition_code")
ENCODING_FOLDS = 5

RATIOS = {
    "km_per_year": "try_divide(12D * mileage_km, age_months)",
    "kw_per_litre": "try_divide(1000D * power_kw, engine_cc)",
}
INTERACTIONS = {
    "age_x_mileage": ("age_months", "mileage_km"),
    "age_x_power": ("age_months", "power_kw"),
    "mileage_x_power": ("mileage_km", "power_kw"),
}


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive two ratios and three interaction terms; each is null if an input is null or negative, or its divisor 0."""
    input_cols = ["age_months", "mileage_km", "engine_cc", "power_kw"]
    cars_df = null_if_negative(load_listings(spark, data_dir, input_cols), input_cols)
    return features.add_interactions(
        features.derive_features(cars_df, RATIOS), INTERACTIONS
    ).drop(*input_cols)


def log_transform_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform every strongly right-skewed column, including price, and leave the others unchanged."""
    return log_transform(load_numeric_columns(spark, data_dir), NUMERIC_COLUMNS)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the brand using levels learned from the training rows, and save the levels."""
    cars_df = load_listings(spark, data_dir, ["brand"])
    encoder = encoding.fit_one_hot(
        features.get_train_rows(features.train_test_split(cars_df, KEY)), "brand"
    )
    Folder.for_output(spark, output_dir).report("one_hot", asdict(encoder))
    return encoder.transform(cars_df, "indicators")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the condition grade, from 0 for poor to 4 for excellent."""
    return encoding.ordinal_encode(
        load_listings(spark, data_dir, [CONDITION.source]), **asdict(CONDITION)
    )


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the high-cardinality model name with the out-of-fold mean log price to avoid target leakage."""
    cars_df = priced(spark, data_dir, ["model_name"], predictors=()).withColumns(
        {
            "model_key": F.coalesce(normalise_label(F.col("model_name")), F.lit("")),
            "fold": assign_fold(KEY, ENCODING_FOLDS),
        }
    )
    encoder = encoding.fit_target_encoder(
        cars_df, ["model_key"], LOG_PRICE, "fold", ENCODING_FOLDS
    )
    encoded_df = encoder.transform(cars_df, "fold")
    return encoded_df.selectExpr(
        KEY,
        "model_key",
        "fold",
        "model_key_support AS support",
        "model_key_encoded AS encoded",
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the listings 70/30 into train and test sets, using the same deterministic split as the model jobs.

    Writes the features and targets as `x_train`, `x_test`, `y_train` and `y_test`, each with the key column.
    """
    split_df = features.train_test_split(
        load_listings(spark, data_dir, NUMERIC_COLUMNS), KEY
    )
    with cached(split_df) as cars_df, Folder.for_output(
        spark, output_dir
    ).new_run() as run:
        saved_tables = features.SplitTables(
            *run.write_tables(
                **features.split_features_and_target(cars_df, KEY, PRICE)._asdict()
            )
        )
    train_df = saved_tables.y_train.select(
        KEY, F.lit(TRAIN).alias(features.SPLIT), PRICE
    )
    return train_df.union(saved_tables.y_test.select(KEY, F.lit(TEST), PRICE))


def prepare_regression_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log-transform skewed columns, scale the predictors, encode fuel and condition, and save the table for analysis.

    The list of log-transformed columns, the scaling parameters and the category levels are saved with the table.
    A rerun replaces both the table and this metadata.
    """
    cars_df = priced(spark, data_dir, ["fuel", CONDITION.source]).drop(LOG_PRICE)
    with cached(cars_df):
        preprocessor = fit_preprocessing(
            cars_df, PREDICTORS, PRICE, nominal=["fuel"], ordinal=[CONDITION]
        )
        target_cols = F.col(PRICE).alias("target"), F.lit(
            PRICE in preprocessor.logged
        ).alias("target_logged")
        preprocessed_df = preprocessor.transform(cars_df).select(
            KEY, *PREDICTORS, "fuel_flags", CONDITION.output, *target_cols
        )
        return save_preprocessed(
            Folder.for_output(spark, output_dir), preprocessed_df, preprocessor
        )


def export_prepared_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the preprocessed listings as spreadsheet-compatible CSV and read them back losslessly.

    The schema, the list of log-transformed columns, the scaling parameters and the category levels are saved with
    the files. A rerun replaces all of them.
    """
    passthrough_cols = ["listed_at", "model_name"]
    with cached(
        priced(spark, data_dir, [*passthrough_cols, "fuel"]).drop(LOG_PRICE)
    ) as cars_df:
        preprocessor = fit_preprocessing(cars_df, PREDICTORS, PRICE, nominal=["fuel"])
        preprocessed_df = preprocessor.transform(cars_df).selectExpr(
            KEY, *passthrough_cols, *PREDICTORS, "fuel_flags", f"{PRICE} AS target"
        )
        return save_preprocessed(
            Folder.for_output(spark, output_dir), preprocessed_df, preprocessor, "csv"
        )
