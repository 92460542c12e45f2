"""Captured tab-separated result sets, one file per capture.

A collector saves each query's output as text: a header line of column
names, then one line per row with fields joined by tabs.  ``NULL`` marks a
null, an empty field is the empty string, and tabs, newlines and backslashes
inside values are escaped as ``\\t``, ``\\n`` and ``\\\\``.  The capture id is the
name of the file's folder (``<id>`` or ``capture_id=<id>``).

``read.csv`` is not used: it cannot tell an empty field from ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FOLDER_ID = r"/(?:capture_id=)?(\d+)/[^/]*$"
_PLACEHOLDER = "\u0000"


def unescape(field: Column) -> Column:
    """Undo the ``\\t``, ``\\n`` and ``\\\\`` escapes of one field."""
    s = F.replace(field, F.lit("\\\\"), F.lit(_PLACEHOLDER))
    s = F.replace(s, F.lit("\\t"), F.lit("\t"))
    s = F.replace(s, F.lit("\\n"), F.lit("\n"))
    return F.replace(s, F.lit(_PLACEHOLDER), F.lit("\\"))


def parse_result_lines(lines: DataFrame, schema: StructType, key: str = "capture_id") -> DataFrame:
    """Turn ``(path, value)`` text lines into typed rows of ``schema``.

    ``schema`` lists the key column first, then the file's columns in order.
    """
    columns = [f for f in schema.fields if f.name != key]
    header = "\t".join(f.name for f in columns)
    fields = F.split(F.col("value"), "\t", -1)
    typed = []
    for i, f in enumerate(columns):
        raw = fields[i]
        value = F.when(raw == F.lit("NULL"), F.lit(None)).otherwise(unescape(raw))
        typed.append((value if isinstance(f.dataType, StringType) else value.try_cast(f.dataType)).alias(f.name))
    rows = lines.where((F.col("value") != F.lit(header)) & (F.size(fields) == len(columns)))
    key_type = schema[key].dataType
    return rows.select(F.regexp_extract("path", FOLDER_ID, 1).cast(key_type).alias(key), *typed)


def read_result_sets(spark: SparkSession, path: str, schema: StructType, key: str = "capture_id") -> DataFrame:
    """Read a folder tree of captured result-set files into typed rows.

    Lines are independent, so files split freely across tasks; header lines
    are dropped wherever they fall and empty files give no rows.
    """
    lines = (
        spark.read.schema("value string")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.input_file_name().alias("path"), "value")
    )
    return parse_result_lines(lines, schema, key)
