"""Exploratory analysis of the listings: column profiles, distributions and associations with price."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.operators import association, exploration, profiling
from eigenmill.plans.cars.inputs import (
    CATEGORIES,
    LOG_PRICE,
    NUMERIC_COLUMNS,
    PREDICTORS,
    PRICE,
    TABLE,
    load_numeric_columns,
    priced,
)
from eigenmill.sources.storage import cached
from eigenmill.sources.tables import load_table

__all__ = [
    "boxplot_stats",
    "histograms",
    "profile_columns",
    "scatter_bins",
    "screen_features",
    "skewness_report",
    "two_way_anova",
]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's variable type and whether it would be a regression or classification target."""
    return profiling.profile_columns(load_table(spark, data_dir, TABLE))


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's skewness before and after a log transform, to decide which to transform."""
    return profiling.skewness_report(
        load_numeric_columns(spark, data_dir), NUMERIC_COLUMNS
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier counts of each numeric column."""
    return exploration.boxplot_stats(
        load_numeric_columns(spark, data_dir), NUMERIC_COLUMNS
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column with 20 equal-width bins."""
    return exploration.histogram(load_numeric_columns(spark, data_dir), NUMERIC_COLUMNS)


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of price against each predictor on a 20 by 20 grid."""
    bins_df = exploration.scatter_bins(priced(spark, data_dir), PREDICTORS, PRICE)
    return bins_df.withColumnRenamed("mean_y", "mean_price")


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric and categorical variable for association with log price, to guide feature selection."""
    with cached(
        priced(spark, data_dir, CATEGORIES).select(*PREDICTORS, *CATEGORIES, LOG_PRICE)
    ) as cars_df:
        return association.screen_features(cars_df, PREDICTORS, CATEGORIES, LOG_PRICE)


def two_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the effects of fuel, gearbox and their interaction on the log price."""
    cars_df = priced(spark, data_dir, ["fuel", "gearbox"], predictors=())
    return association.two_way_anova(cars_df, "fuel", "gearbox", LOG_PRICE)
