"""Column selection, validation and arithmetic that is safe for names with spaces or dots.

Expressions with one term per feature are built as SQL strings, because parsing one string is much cheaper than
building the same expression tree with one JVM call per operator.
"""

from collections.abc import Iterable, Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from eigenmill.errors import SchemaError


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_name_literal(name: str) -> str:
    """Format a column name as a SQL string literal, for tables with one row per column."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return F.col(quote(name))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring duplicate names."""
    return df.selectExpr(*map(quote, dict.fromkeys(names)))


def as_array(names: Iterable[str]) -> Column:
    """Combine the given columns into an array column."""
    return F.expr(f"array({', '.join(map(quote, names))})")


def build_double_projection(names: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return aliases x0, x1, ... and the SQL expressions that cast each column to double under its alias."""
    aliases = [f"x{i}" for i in range(len(names))]
    return aliases, [
        f"double({quote(name)}) AS {alias}" for name, alias in zip(names, aliases)
    ]


def finite_sql(name: str) -> str:
    """Build a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({quote(name)})) < double('inf')"


def all_finite(names: Iterable[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite, and false or null otherwise."""
    return F.expr(" AND ".join(map(finite_sql, names)))


def all_non_negative(names: Iterable[str]) -> Column:
    """Return true where all of the columns are non-negative, and false or null otherwise."""
    return F.expr(" AND ".join(f"{quote(name)} >= 0" for name in names))


def null_if_not_finite(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace NaN and infinity with null in each of the given columns."""
    float_cols = [
        name
        for name in names
        if isinstance(df.schema[name].dataType, FloatType | DoubleType)
    ]
    return df.withColumns(
        {
            name: F.expr(f"if({finite_sql(name)}, {quote(name)}, NULL)")
            for name in float_cols
        }
    )


def null_if_negative(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace negative sentinel values with null in each of the given columns."""
    return df.withColumns(
        {name: F.expr(f"if({quote(name)} >= 0, {quote(name)}, NULL)") for name in names}
    )


def linear(
    names: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus an intercept, or null if any of them is null."""
    return F.expr(_linear_combination_sql(names, weights, intercept))


def null_to_nan_sql(name: str, origin: float = 0.0) -> str:
    """Build SQL that casts a column to double, subtracts `origin` and replaces null with NaN.

    The result is non-nullable, so arithmetic on it compiles without a null check per operator.
    """
    return f"coalesce(double({quote(name)}){f' - {number(origin)}' if origin else ''}, double('nan'))"


def apply_affine_transform(
    df: DataFrame,
    input_cols: Sequence[str],
    matrix: Iterable[Iterable[float]],
    output_cols: Sequence[str],
    origin: Iterable[float] | None = None,
    offsets: Iterable[float] | None = None,
) -> DataFrame:
    """Add `output_cols` = `matrix` x (`input_cols` - `origin`) + `offsets`.

    All outputs are null unless every input is finite.
    """
    terms = [f"_term{i}" for i in range(len(input_cols))]
    origin, offsets = repeat(0.0) if origin is None else origin, (
        repeat(0.0) if offsets is None else offsets
    )
    sum_exprs = (
        _linear_combination_sql(terms, row, offset)
        for row, offset in zip(matrix, offsets)
    )
    # Adding zero times the sum turns infinity into NaN. It also makes the sum a common subexpression, which Spark
    # codegen emits as a separate method; the JVM would not compile a single method with the whole matrix product.
    output_exprs = (
        F.expr(f"nanvl(({expr}) + 0D * ({expr}), NULL)") for expr in sum_exprs
    )
    shifted_df = df.selectExpr(
        "*",
        *(
            f"{null_to_nan_sql(c, x)} AS {t}"
            for c, x, t in zip(input_cols, origin, terms)
        ),
    )
    return shifted_df.withColumns(
        dict(zip(output_cols, output_exprs, strict=True))
    ).drop(*terms)


def bin_sql(name: str, low: float, high: float, num_bins: int) -> str:
    """Build SQL for the zero-based equal-width bin index of a value in [low, high].

    The maximum falls in the last bin. Multiplying before dividing keeps the bin edges exact for 32-bit integers.
    """
    bin_index = f"int({number(num_bins)} * ({quote(name)} - {number(low)}) / {number(high - low or 1)})"
    return f"if({bin_index} < {num_bins:d}, {bin_index}, {bin_index} - 1)"


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the given columns is missing."""
    existing_cols = df.columns
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise SchemaError(
            f"missing columns {missing_cols}; the table has {existing_cols}"
        )


def require_numeric(df: DataFrame, names: Sequence[str]) -> None:
    """Raise `SchemaError` if `names` is empty or any of the columns is missing or non-numeric."""
    if not names:
        raise SchemaError("at least one numeric column is needed")
    require_columns(df, names)
    non_numeric_cols = [
        name for name in names if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric_cols:
        raise SchemaError(f"columns {non_numeric_cols} are not numeric")


def require_integer_key(df: DataFrame, key: str) -> None:
    """Raise `SchemaError` unless the key is an integer column."""
    require_columns(df, [key])
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise SchemaError(f"the key {key!r} is not an integer column")


def _linear_combination_sql(
    names: Sequence[str], weights: Iterable[float], intercept: float
) -> str:
    terms = [
        f"{quote(name)} * {number(weight)}"
        for name, weight in zip(names, weights, strict=True)
    ]
    return " + ".join([*terms, number(intercept)])
