"""Column expressions shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType

from eigenmill.errors import SchemaError
from eigenmill.functions.columns import column, require_columns, require_integer_key

WHITE_SPACE = " \t\n\v\f\r"


def require_document_schema(docs: DataFrame, key: str, text: str) -> None:
    """Raise `SchemaError` unless `key` is an integer column and `text` is a string column."""
    require_integer_key(docs, key)
    require_columns(docs, [text])
    if not isinstance(docs.schema[text].dataType, StringType | NullType):
        raise SchemaError(f"the text {text!r} is not a string column")


def whole_text(text: str) -> Column:
    """Return the text column, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def document_identity(key: str, *content: Column) -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate ids. It sorts by `id`, nulls last."""
    doc_id = column(key).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(*content).alias("digest"),
    )


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the id's decimal string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (F.crc32(column(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct `row` to avoid name collisions with temporary columns. Unpack with `row.*`."""
    return F.struct(*map(column, docs.columns)).alias("row")
