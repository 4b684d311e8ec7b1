"""Helpers to load tables by name and to convert between DataFrames and small driver-side collections."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eigenmill.errors import TooLargeError


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir}/{name}.{fmt}"


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read `<data_dir>/<name>.<fmt>`, which may be a file or a directory. CSV files must have a header row."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, inferSchema=schema is None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(data_dir, name, fmt))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from a small collection of rows. Reading it does not trigger a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small aggregate to the driver, raising `TooLargeError` if it has more than `max_rows` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return rows
