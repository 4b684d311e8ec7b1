"""Loaders for the car listings table.

The source can contain exact duplicate rows. Jobs select only the columns they need before deduplicating, which keeps
the shuffle small and preserves predicate pushdown. Negative numbers are sentinels for missing values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import all_non_negative, null_if_negative
from eigenmill.operators.features import select_features, train_test_split
from eigenmill.sources.schemas import CAR_CATEGORIES, CAR_PREDICTORS
from eigenmill.sources.tables import load_table

TABLE = "car_listings"
KEY = "listing_id"
PREDICTORS = CAR_PREDICTORS
CATEGORIES = CAR_CATEGORIES
PRICE = "price"
NUMERIC_COLUMNS = (*PREDICTORS, PRICE)
LOG_PRICE = "log_price"
MODEL_COLUMNS = (*PREDICTORS, LOG_PRICE)
CONDITION_ORDER = ("poor", "fair", "good", "very good", "excellent")


def log_price() -> Column:
    """Return the model target, ln(1 + price), or null if the price is missing."""
    return F.expr(f"if({PRICE} >= 0, log1p({PRICE}), NULL)")


def load_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the key and the given columns of all listings, deduplicated."""
    return select_features(
        load_table(spark, data_dir, TABLE), [KEY, *columns]
    ).distinct()


def load_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictors and price of all listings, deduplicated, with negative values replaced by null."""
    numeric_df = select_features(
        load_table(spark, data_dir, TABLE), [KEY, *NUMERIC_COLUMNS]
    )
    return null_if_negative(numeric_df, NUMERIC_COLUMNS).distinct()


def load_priced_rows(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = (),
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Load the rows with no missing price or predictors. Duplicates are kept, so no shuffle is needed."""
    numeric_columns = [*predictors, PRICE]
    return select_features(
        load_table(spark, data_dir, TABLE), [KEY, *numeric_columns, *extra_columns]
    ).filter(all_non_negative(numeric_columns))


def priced(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = (),
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Deduplicate the result of `load_priced_rows` and add the log price.

    Numeric-only rows are deduplicated by key, so model training can reuse the partitioning. `extra_columns` may
    include strings, for which that would require a sort, so in that case rows are deduplicated on all columns.
    """
    df = load_priced_rows(spark, data_dir, extra_columns, predictors)
    return (df.distinct() if extra_columns else df.dropDuplicates([KEY])).withColumn(
        LOG_PRICE, log_price()
    )


def load_priced_with_split(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = (),
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    return train_test_split(priced(spark, data_dir, extra_columns, predictors), KEY)
