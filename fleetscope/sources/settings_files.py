"""Variable and status dump files: one ``name<TAB>value`` line per setting.

Files live in a folder per capture (``<id>`` or ``capture_id=<id>``) and are
named after the dump (``variables`` or ``status``), or sit in a ``dump=<name>``
folder below it.  Line numbers matter (the
later of two lines with one name wins), and ``read.text`` does not give them,
so each dump is read whole: a dump is a few hundred lines of one server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_PATTERN = r"/(?:capture_id=)?(\d+)/(?:dump=([^/]+)/[^/]*|([^/.]+)[^/]*)$"


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    """Numbered (capture_id, dump, line_no, name, value) lines of dump files.

    ``name`` is the text before the first tab (null when there is none, as no setting is nameless) and ``value`` the rest (which may
    hold tabs); a line without a tab has a null value.
    """
    files = (
        spark.read.schema("value string")
        .option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(F.input_file_name().alias("path"), "value")
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    lines = files.where(F.length("value") > 0).select(
        F.regexp_extract("path", FILE_PATTERN, 1).cast("bigint").alias("capture_id"),
        F.coalesce(
            F.nullif(F.regexp_extract("path", FILE_PATTERN, 2), F.lit("")),
            F.regexp_extract("path", FILE_PATTERN, 3),
        ).alias("dump"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    )
    has_tab = F.instr(F.col("line"), "\t") > 0
    return lines.select(
        "capture_id", "dump", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.nullif(F.substring_index(F.col("line"), "\t", 1), F.lit("")).alias("name"),
        F.when(has_tab, F.expr("substring(line, instr(line, '\t') + 1)")).alias("value"),
    )
