"""End-to-end regression analysis: preprocessing, exploration, fitting, overfitting and assumption checks, reporting."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    all_finite,
    column,
    select_columns,
    require_columns,
    require_numeric,
)
from eigenmill.functions.sampling import TEST, TRAIN
from eigenmill.operators.diagnostics import (
    AssumptionTest,
    Generalization,
    assumption_checks,
    assumption_table,
    residual_autocorrelation,
)
from eigenmill.operators.encoding import ordinal_encode
from eigenmill.operators.features import (
    SPLIT,
    add_interactions,
    train_test_split,
    get_train_rows,
)
from eigenmill.operators.linear import LeastSquaresFit, fit_least_squares
from eigenmill.operators.moments import compute_grouped_moments
from eigenmill.operators.preparation import (
    OrdinalColumn,
    PreprocessingModel,
    fit_preprocessing,
)
from eigenmill.session import run_concurrently
from eigenmill.sources.storage import Folder, cached
from eigenmill.sources.tables import create_local_df


@dataclass(frozen=True)
class RegressionReport:
    """Results of a regression analysis. All statistics except the test R-squared describe the training set."""

    preparation: PreprocessingModel
    fit: LeastSquaresFit
    generalization: Generalization
    assumptions: list[AssumptionTest]
    durbin_watson: float | None

    def variable_table(self, spark: SparkSession) -> DataFrame:
        """Return each variable's skewness, log-transform flag and correlation with the preprocessed target."""
        target = self.preparation.target
        log_transformed = self.preparation.logged
        rows = (
            (
                name,
                skewness,
                name in log_transformed,
                self.fit.moments.pearson(name, target),
            )
            for name, skewness in self.preparation.skewness.items()
        )
        return create_local_df(
            spark,
            rows,
            "variable string, skewness double, logged boolean, correlation double",
        )

    def summary_table(self, spark: SparkSession) -> DataFrame:
        """Return a single row of model-level metrics."""
        return self._with_checks(self.fit.summary_table(spark))

    def overview_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with the main model-level metrics repeated on each row."""
        metrics = {
            name: F.lit(getattr(self.fit.summary, name)).cast("double")
            for name in ("adj_r2", "f_value")
        }
        return self._with_checks(self.fit.term_table(spark).withColumns(metrics))

    def save(self, folder: Folder) -> None:
        """Write the tables `variables`, `summary`, `terms` and `assumptions`, the fitted models and the `baselines`."""
        spark = folder.spark
        folder.write_document("preparation", asdict(self.preparation))
        folder.write_document(
            "baselines",
            {spec.source: spec.baseline for spec in self.preparation.nominal},
        )
        self.fit.model.save(folder)
        folder.write_tables(
            variables=self.variable_table(spark),
            summary=self.summary_table(spark),
            terms=self.fit.term_table(spark),
            assumptions=assumption_table(spark, self.assumptions),
        )

    def _with_checks(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "r2_train": F.lit(self.generalization.r2_train).cast("double"),
                "r2_test": F.lit(self.generalization.r2_test).cast("double"),
                "overfit": F.lit(self.generalization.overfit).cast("boolean"),
                "durbin_watson": F.lit(self.durbin_watson).cast("double"),
            }
        )


def regression_report(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    order_by: Sequence[str] = (),
    split: bool = True,
    nominal: Sequence[str] = (),
    ordinal: Sequence[OrdinalColumn] = (),
    interactions: Sequence[Sequence[str]] = (),
    rescale: bool = True,
) -> RegressionReport:
    """Run the regression analysis on the complete rows, with an optional 70/30 train/test split by `key`.

    The model terms are the `features`, the encoded `ordinal` columns, a product 'a*b' for each pair in `interactions`,
    and an indicator 'column=level' for each level but the first of the `nominal` columns. `rescale` log-transforms
    skewed numeric columns and standardizes the features. Preprocessing is fitted on the training set only. Residuals
    are ordered by `order_by`, then `key`. Raises `FitError` if the fit has no unique solution.
    """
    numeric_cols = [*features, target]
    sort_cols = [*order_by, key]
    ordinal_cols = [spec.source for spec in ordinal]
    require_numeric(df, numeric_cols)
    require_columns(df, [*sort_cols, *nominal, *ordinal_cols])
    input_df = select_columns(df, [*sort_cols, *numeric_cols, *nominal, *ordinal_cols])
    encoded_cols = [spec.output for spec in ordinal]
    for spec in ordinal:
        input_df = ordinal_encode(input_df, spec.source, spec.order, spec.output)
    input_df = input_df.filter(
        reduce(
            and_,
            (column(name).isNotNull() for name in nominal),
            all_finite([*numeric_cols, *encoded_cols]),
        )
    )

    with cached(
        train_test_split(input_df, key)
        if split
        else input_df.withColumn(SPLIT, F.lit(TRAIN))
    ) as split_df:
        preprocessor = fit_preprocessing(
            get_train_rows(split_df),
            features,
            target,
            nominal,
            ordinal,
            rescale=rescale,
        )
        interaction_terms = {f"{a}*{b}": (a, b) for a, b in interactions}
        indicators = preprocessor.indicators
        preprocessed_df = add_interactions(
            preprocessor.spread_flags(preprocessor.transform(split_df)),
            interaction_terms,
        )
        terms = [*features, *encoded_cols, *interaction_terms, *indicators]
        moments_by_split = compute_grouped_moments(
            preprocessed_df, [*terms, target], SPLIT
        )
        train_moments = moments_by_split[TRAIN]
        test_moments = moments_by_split[TEST]
        fit = fit_least_squares(train_moments, terms, target)
        assumptions, durbin_watson = run_concurrently(
            df.sparkSession,
            lambda: assumption_checks(fit, get_train_rows(preprocessed_df)),
            lambda: residual_autocorrelation(
                fit, get_train_rows(preprocessed_df), sort_cols
            ),
        )
    renamed_terms = tuple(
        term._replace(term=indicators.get(term.term, term.term)) for term in fit.terms
    )
    generalization = Generalization.from_r2(
        train_moments.count,
        test_moments.count,
        fit.summary.r2,
        fit.model.r2(test_moments),
    )
    return RegressionReport(
        preprocessor,
        replace(fit, terms=renamed_terms),
        generalization,
        assumptions,
        durbin_watson,
    )
