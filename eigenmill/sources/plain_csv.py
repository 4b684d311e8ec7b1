"""Spreadsheet-compatible CSV files that round-trip losslessly.

Null is written as an empty field and the empty string as a quoted empty field. Quotes are doubled, backslashes are
literal, and numbers and timestamps keep full precision. The schema is stored in a JSON sidecar file.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eigenmill.sources.storage import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


def write_csv(folder: Folder, name: str, df: DataFrame) -> None:
    """Write a new CSV table and its schema. All columns must have scalar types."""
    folder.write_document(f"{name}_types", df.schema.jsonValue())
    df.write.options(**_CSV_OPTIONS).csv(folder.child(name).path)


def read_csv(folder: Folder, name: str) -> DataFrame:
    """Read a table written by `write_csv`, failing on malformed records.

    Fields may contain line breaks, so each file is read by a single task.
    """
    reader = folder.spark.read.schema(
        StructType.fromJson(folder.read_document(f"{name}_types"))
    )
    # Spark maps an unquoted empty field to `nullValue` and then to null. A random sentinel won't collide with data.
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder.child(name).path)
