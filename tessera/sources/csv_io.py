"""Headed CSV as an exchange format.

Fields holding the delimiter, quotes or line breaks are quoted; quotes inside a
field are doubled, so any UTF-8 text survives a write and a read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: A field without quotes is null and one with empty quotes is an empty text.  The
#: reader compares fields with its null value, so that must be no possible text.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\x00null", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of headed CSV files, one per partition."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    date_format: str | None = None,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read headed CSV with the types of ``schema``, or with those that ``infer`` finds.

    ``date_format`` and ``timestamp_format`` give the text layout of the
    schema's date and zone-free timestamp columns (for example ``dd-MM-yyyy``).
    ``infer`` reads the files twice, see :func:`with_found_types`; with neither,
    every column is text.  Fields may hold line breaks, so a file is read by one
    task: deliver large tables as many files.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
        return reader.csv(path)
    texts = reader.csv(path)
    return with_found_types(texts) if infer else texts


_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?"

#: Types in the order they are tried, with the shape that every value must have.  A leading
#: zero or plus, an outer space or more digits than a number keeps make a column text.
_SHAPES = {
    "bigint": r"\A(0|-?[1-9]\d{0,17})\z",
    "double": r"\A(-?(0|[1-9]\d{0,15})(\.\d+)?(E-?\d{1,3})?|NaN|-?Infinity)\z",
    "boolean": r"\A(true|false)\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp": _TIME + r"(Z|[+-]\d\d:\d\d)\z",
    "timestamp_ntz": _TIME + r"\z",
}


def with_found_types(texts: DataFrame) -> DataFrame:
    """Give every text column the first type that states all of its values.

    One pass looks at all values of all columns.  Numbers, ``true`` and ``false``, ISO dates and
    ISO times are recognised; times with an offset are instants, the same in any session
    zone, and times without one stay wall times.  Columns that hold anything else stay
    as they are, and so do columns without values.
    """

    def column(name: str) -> Column:
        return F.col(f"`{name}`")

    def fits(name: str, kind: str) -> Column:
        stated = column(name).rlike(_SHAPES[kind]) & column(name).try_cast(kind).isNotNull()
        return F.bool_and(F.when(column(name).isNotNull(), stated))

    checks = [F.struct(*[fits(c, kind).alias(kind) for kind in _SHAPES]).alias(f"c{i}") for i, c in enumerate(texts.columns)]
    found = texts.agg(*checks).first()
    kinds = [next((kind for kind in _SHAPES if found[i][kind]), "string") for i in range(len(texts.columns))]
    return texts.select(*[column(c).cast(kind).alias(c) for c, kind in zip(texts.columns, kinds)])
