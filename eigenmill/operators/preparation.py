"""Preprocess a table for regression and persist it so that the analysis can resume from the saved output."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    all_finite,
    as_array,
    column,
    select_columns,
    quote,
    require_numeric,
)
from eigenmill.operators.encoding import OneHotEncoder, fit_one_hot, ordinal_encode
from eigenmill.operators.profiling import (
    SKEW_THRESHOLD,
    SKEWNESS,
    STD_DEV,
    aggregate_per_column,
    skewness_report,
)
from eigenmill.operators.scaling import Scaler
from eigenmill.sources.plain_csv import read_csv, write_csv
from eigenmill.sources.storage import Folder


@dataclass(frozen=True)
class OrdinalColumn:
    """Ordinal encoding spec: the source column, its levels from lowest to highest, and the output column."""

    source: str
    order: Sequence[str]
    output: str


@dataclass(frozen=True)
class PreprocessingModel:
    """Fitted preprocessing state: the log-transformed columns, the scaler and the category levels."""

    target: str
    logged: tuple[str, ...]
    skewness: dict[str, float | None]
    scaler: Scaler
    nominal: tuple[OneHotEncoder, ...]
    ordinal: tuple[OrdinalColumn, ...]

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(
            data["target"],
            tuple(data["logged"]),
            data["skewness"],
            Scaler.from_dict(data["scaler"]),
            tuple(map(OneHotEncoder.from_dict, data["nominal"])),
            tuple(OrdinalColumn(**ordinal) for ordinal in data["ordinal"]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Log-transform and scale in place (the target is never scaled); add `<nominal>_flags` and ordinal codes."""
        df = self.scaler.transform(
            apply_log1p(df, [*self.scaler.features, self.target], self.logged)
        )
        for encoder in self.nominal:
            df = encoder.transform(df, f"{encoder.source}_flags")
        for ordinal in self.ordinal:
            df = ordinal_encode(df, ordinal.source, ordinal.order, ordinal.output)
        return df

    @property
    def indicators(self) -> dict[str, str]:
        """Mapping from each indicator column created by `spread_flags` to its model term name."""
        return {
            col_name: term
            for encoder in self.nominal
            for col_name, term in zip(encoder.columns, encoder.names)
        }

    def spread_flags(self, df: DataFrame) -> DataFrame:
        """Replace each `<nominal>_flags` array with one indicator column per level."""
        for encoder in self.nominal:
            if (flags_col := f"{encoder.source}_flags") in df.columns:
                indicator_cols = {
                    name: F.get(column(flags_col), i)
                    for i, name in enumerate(encoder.columns)
                }
                df = df.withColumns(indicator_cols).drop(flags_col)
        return df

    def in_target_units(self, prediction: Column) -> Column:
        """Convert a prediction of the preprocessed target back to the target's original units."""
        return F.expm1(prediction) if self.target in self.logged else prediction


def find_skewed_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> list[str]:
    """Return the columns whose skewness exceeds the threshold and whose values are all valid for log1p."""
    return [
        row.column_name
        for row in skewness_report(df, columns, threshold).collect()
        if row.needs_log
    ]


def apply_log1p(
    df: DataFrame, columns: Sequence[str], log_cols: Sequence[str]
) -> DataFrame:
    """Cast the columns to double, and replace those in `log_cols` with ln(1 + x)."""
    functions = {name: "log1p" if name in log_cols else "double" for name in columns}
    return df.withColumns(
        {
            name: F.expr(f"{function}({quote(name)})")
            for name, function in functions.items()
        }
    )


def log_transform(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Log-transform the skewed columns in place, and list their names in the `logged` column."""
    log_cols = find_skewed_columns(df, columns, threshold)
    return apply_log1p(df, columns, log_cols).withColumn(
        "logged", F.lit(log_cols).cast("array<string>")
    )


def fit_preprocessing(
    df: DataFrame,
    predictors: Sequence[str],
    target: str,
    nominal: Sequence[str] = (),
    ordinal: Sequence[OrdinalColumn] = (),
    threshold: float = SKEW_THRESHOLD,
    rescale: bool = True,
) -> PreprocessingModel:
    """Fit a preprocessing model on the complete rows. `rescale=False` disables both log transforms and scaling.

    Raw and log-transformed statistics for each numeric column are computed together, so fitting the scaler
    needs no second pass after choosing which columns to transform.
    """
    columns = [*predictors, target]
    require_numeric(df, columns)
    valid_df = df.filter(all_finite(columns))
    aggregations = {
        "n": "count(*)",
        "skewness": SKEWNESS,
        "low": "double(min({x}))",
        "mean": "if(min({x}) = max({x}), min({x}), sum(double({x})) / count(*))",
        "std": STD_DEV,
        "log_mean": "sum(log1p({x})) / count(*)",
        "log_std": "stddev_pop(log1p({x}))",
    }
    stats = aggregate_per_column(valid_df, columns, aggregations).collect()
    if not stats[0].n:
        raise FitError("there are no complete rows to prepare")
    log_cols = tuple(
        row.column_name
        for row in stats
        if row.std and row.skewness > threshold and row.low > -1
    )
    scaler_params = [
        (r.log_mean, r.log_std) if r.column_name in log_cols else (r.mean, r.std)
        for r in stats[:-1]
    ]
    if not rescale:
        log_cols, scaler_params = (), [(0.0, 1.0)] * len(predictors)
    return PreprocessingModel(
        target,
        log_cols,
        {row.column_name: row.skewness for row in stats},
        Scaler(tuple(predictors), stats[0].n, *np.array(scaler_params).T),
        tuple(fit_one_hot(valid_df, name) for name in nominal),
        tuple(ordinal),
    )


def save_preprocessed(
    folder: Folder,
    df: DataFrame,
    model: PreprocessingModel,
    fmt: Literal["parquet", "csv"] = "parquet",
) -> DataFrame:
    """Save the table and its preprocessing model, replacing any earlier save, and return the reloaded table.

    In CSV, each one-hot indicator is written as a separate column.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"the format must be 'parquet' or 'csv', not {fmt!r}")
    with folder.new_run() as run:
        run.write_document(
            "preparation", {**asdict(model), "format": fmt, "columns": df.columns}
        )
        if fmt == "parquet":
            return run.write_table("prepared", df)
        write_csv(run, "prepared", model.spread_flags(df))
    return load_preprocessed(folder)[0]


def load_preprocessed(folder: Folder) -> tuple[DataFrame, PreprocessingModel]:
    """Load the table and model from the latest completed run. Raises `FileNotFoundError` if there is none."""
    run = folder.latest_run()
    metadata = run.read_document("preparation")
    model = PreprocessingModel.from_dict(metadata)
    if metadata.get("format") != "csv":
        return run.read_table("prepared"), model
    flag_cols = {
        f"{encoder.source}_flags": as_array(encoder.columns).cast("array<int>")
        for encoder in model.nominal
    }
    return (
        select_columns(
            read_csv(run, "prepared").withColumns(flag_cols), metadata["columns"]
        ),
        model,
    )
