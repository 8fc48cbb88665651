"""CSV export of reports: a header line, RFC 4180 quoting and plain numbers.

Spark would write doubles such as 12345678.9 as ``1.23456789E7``, escape quotes
with a backslash and trim strings. Here numbers are formatted as plain decimals,
quotes inside a field are doubled, fields holding a comma, quote or line break are
quoted, and leading and trailing spaces are kept. Null becomes an empty field, an empty
text a quoted one. Only the first part file starts with the header line, so the parts
put together in order are one valid CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _plain(c: Column) -> Column:
    """A double as a plain decimal without trailing zeros.

    All its digits are kept; a number too large or too small to be written out with 18
    places keeps its exponent.
    """
    text = c.cast("string")
    exact = text.try_cast("decimal(38,18)")
    plain = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")  # 18 places: never only an integer
    return F.when(exact.cast("double") == c, plain).otherwise(text)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Every column as the text the CSV holds: plain numbers, ISO-like timestamps."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit("NaN")).otherwise(_plain(c))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = c.cast("string")  # with fractions of a second, if any
        elif isinstance(field.dataType, T.DecimalType):
            c = c.cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV text to the folder ``path``, replacing earlier output.

    The folder holds the header line in its first part file, then one part file per
    partition; a sorted report keeps its order across the part files.
    """
    header = df.sparkSession.range(0, 1, 1, 1).select(*(F.lit(c).alias(c) for c in df.columns))
    header.union(csv_text_columns(df)).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark, path: str, columns: list[str]) -> DataFrame:
    """Read an exported report back with every field as text, quotes removed."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # An empty field is null; a quoted empty one is an empty text, so null needs another mark.
    rows = spark.read.schema(schema).options(**_WRITE_OPTIONS, multiLine="true", nullValue="\u0000").csv(path)
    is_header = F.col("_metadata.file_name").startswith("part-00000")
    for name in columns:
        is_header = is_header & F.col(name).eqNullSafe(F.lit(name))
    return rows.where(~is_header)
