"""Lab CSV files: each unquoted line contains a sample id, the wine features and a quality grade.

Spark's CSV reader would accept `1e5`, `NaN` or a quoted number. A lab line is valid only if all its fields are
valid, with numbers in plain decimal notation, so lines are read as text, validated with one regex and then cast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.sources.schemas import WINE_FEATURES

LINE, STATUS = "raw_line", "status"
VALID = "valid"
REJECTED = "rejected"
SKIPPED = "skipped"

# Name, data type and validation regex of each field, in file order. Only the sample id must be non-empty.
FIELDS = (
    ("sample_id", "bigint", r"[0-9]{1,18}"),
    *((name, "double", r"(?:-?[0-9]{1,9}(?:\.[0-9]++)?)?") for name in WINE_FEATURES),
    ("quality", "int", r"[0-9]{0,9}"),
)

_VALID_LINE_PATTERN = (
    r"\A" + ",".join(f" *+{pattern} *+" for _, _, pattern in FIELDS) + r"\z"
)
_BLANK_OR_HEADER_PATTERN = r"\A *+(?:\z|sample id *+(?:,|\z))"
# Escape sequences for characters that a text reader would treat as line terminators or drop. The backslash is
# escaped first and unescaped last, so every backslash in a file starts an escape sequence.
_ESCAPES = {
    character: f"\\u{ord(character):04x}" for character in "\\\n\r\N{BYTE ORDER MARK}"
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `status` column and, for valid lines, the typed fields. Empty fields become null.

    Null lines, blank lines and headers (whose column names contain spaces) are marked as skipped. Also supports
    streaming DataFrames.
    """
    line = F.coalesce(LINE, F.lit(""))
    status = (
        F.when(line.rlike(_VALID_LINE_PATTERN), VALID)
        .when(line.rlike(_BLANK_OR_HEADER_PATTERN), SKIPPED)
        .otherwise(REJECTED)
    )
    typed_cols = {
        name: F.expr(f"{dtype}(nullif(trim(_fields[{i}]), ''))")
        for i, (name, dtype, _) in enumerate(FIELDS)
    }
    return (
        lines_df.withColumn(STATUS, status)
        .withColumn("_fields", F.when(F.col(STATUS) == VALID, F.split(LINE, ",")))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def write_dataset(lines_df: DataFrame, datasets_dir: str, name: str) -> None:
    """Write raw lines as a new CSV dataset, escaped so that each row occupies exactly one line."""
    line = F.coalesce(LINE, F.lit(""))
    for character, escape in _ESCAPES.items():
        line = F.replace(line, F.lit(character), F.lit(escape))
    lines_df.select(line).write.text(f"{datasets_dir}/{name}.csv")


def read_dataset(spark: SparkSession, datasets_dir: str, name: str) -> DataFrame:
    """Read the named dataset, parse it with `parse_lines` and restore each line's original text."""
    line = F.col(LINE)
    for character, escape in reversed(_ESCAPES.items()):
        line = F.replace(line, F.lit(escape), F.lit(character))
    # Escaping never changes a line's status, so unescape after parsing: it then runs only where raw text is selected.
    return parse_lines(
        spark.read.schema(f"{LINE} string").text(f"{datasets_dir}/{name}.csv")
    ).withColumn(LINE, line)


def select_valid_samples(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col(STATUS) == VALID).select(
        *(name for name, _, _ in FIELDS)
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col(STATUS) == REJECTED).select(LINE)
