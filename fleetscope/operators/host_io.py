"""Disk and network telemetry: raw ``sar`` and ``iostat`` output parsed into long rows.

An output holds several header lines, each naming the columns of the lines below it. The parsers
cut an output into such sections inside its row, so parsing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.hosts import HKEY, NUMERIC_TAIL, TIME_PREFIX, clock, fields, text_lines

SAR_IO_SERIES = {"sar -b": "iops", "sar -d": "disk", "sar -n DEV": "network"}
IOSTAT_CMD = "iostat -dkx 1 5"
DEVICE_COLUMNS = ("DEV", "IFACE")


def _section_rows(outputs: DataFrame, is_header: Callable[[Column], Column], *keep: str) -> DataFrame:
    """Every line of ``lines`` below a header line, with that header's fields as ``names``.

    ``section`` numbers the header lines of an output from 1. Lines above the first one are left out.
    """
    starts = F.filter(F.transform("lines", lambda l, i: F.when(is_header(l), i + 1)), lambda i: i.isNotNull())
    sections = outputs.select(*HKEY, *keep, "lines", starts.alias("starts")).select(
        *HKEY, *keep, "lines", "starts", F.posexplode("starts").alias("pos", "start"))
    end = F.coalesce(F.get("starts", F.col("pos") + 1), F.size("lines") + 1)
    return sections.select(
        *HKEY, *keep, (F.col("pos") + 1).alias("section"), fields(F.get("lines", F.col("start") - 1)).alias("names"),
        F.explode(F.slice("lines", F.col("start") + 1, end - F.col("start") - 1)).alias("line"))


def host_io_history(outputs: DataFrame) -> DataFrame:
    """Long rows of the historical I/O, disk and network series.

    The first line dates an output and every data line has a 12-hour clock time. Averages, restarts
    and error texts give no rows.
    """
    series = F.create_map(*[F.lit(x) for pair in SAR_IO_SERIES.items() for x in pair])
    dated = outputs.where(F.col("command").isin(list(SAR_IO_SERIES)) & F.col("output").isNotNull()).select(
        *HKEY, series[F.col("command")].alias("series"), text_lines().alias("lines")).select(
        "*", F.regexp_extract(F.get("lines", F.lit(0)), r"\d\d/\d\d/\d{4}", 0).alias("date")).where("date <> ''")

    def is_header(line: Column) -> Column:
        return line.rlike(TIME_PREFIX) & ~line.rlike(NUMERIC_TAIL) & ~line.contains("LINUX RESTART")

    rows = _section_rows(dated, is_header, "series", "date").where(
        F.col("line").rlike(TIME_PREFIX) & F.col("line").rlike(NUMERIC_TAIL)).select(
        *HKEY, "series", F.split("date", "/").alias("d"), "names", fields(F.col("line")).alias("values"))
    stamp = F.make_timestamp(*[F.col("d")[k].cast("int") for k in (2, 0, 1)],
                             *clock(F.get("values", F.lit(0)), F.get("values", F.lit(1))), F.lit("UTC"))
    device = F.coalesce(*[F.get("values", F.nullif(F.array_position("names", name), F.lit(0)).cast("int") - 1)
                          for name in DEVICE_COLUMNS])
    long = rows.select(*HKEY, "series", stamp.alias("sample_time"), device.alias("device"), "values",
                       F.posexplode("names").alias("pos", "metric"))
    return long.where((F.col("pos") >= 2) & ~F.col("metric").isin(*DEVICE_COLUMNS)).select(
        *HKEY, "series", "sample_time", "device", "metric",
        F.get("values", F.col("pos")).try_cast("double").alias("value"))


def host_io_samples(outputs: DataFrame) -> DataFrame:
    """Long rows of the one-second ``iostat`` samples, numbered from 1; the first is the average since boot."""
    lines = outputs.where((F.col("command") == IOSTAT_CMD) & F.col("output").isNotNull()).select(
        *HKEY, text_lines().alias("lines"))
    rows = _section_rows(lines, lambda line: line.rlike(r"^\s*Device:?(\s|$)")).where(F.trim("line") != "").select(
        *HKEY, F.col("section").cast("int").alias("sample_no"), "names", fields(F.col("line")).alias("values"))
    return rows.select(*HKEY, "sample_no", "values", F.posexplode("names").alias("pos", "metric")).where(
        "pos > 0").select(*HKEY, "sample_no", F.get("values", F.lit(0)).alias("device"), "metric",
                          F.get("values", F.col("pos")).try_cast("double").alias("value"))


# Reference SQL (DuckDB) for the parsers; tests compare it with the plans. Lines are numbered, and
# a running count of the header lines tells the section.
_IO_LINES = r"""
    SELECT host_id, captured_at, command, line_no, line, regexp_split_to_array(trim(line), '\s+') AS f
    FROM (SELECT host_id, captured_at, command,
                 unnest(string_split(replace(output, chr(13), ''), chr(10))) AS line,
                 unnest(range(1, len(string_split(replace(output, chr(13), ''), chr(10))) + 1)) AS line_no
          FROM host_io_outputs WHERE output IS NOT NULL)
"""

HOST_IO_SAMPLES_SQL = f"""
WITH n AS (
    SELECT *, f[1] IN ('Device', 'Device:') AS header,
           count(*) FILTER (WHERE f[1] IN ('Device', 'Device:'))
               OVER (PARTITION BY host_id, captured_at ORDER BY line_no) AS sample_no
    FROM ({_IO_LINES}) WHERE command = 'iostat -dkx 1 5' AND trim(line) <> ''
)
SELECT n.host_id, n.captured_at, CAST(n.sample_no AS INTEGER) AS sample_no, n.f[1] AS device, h.f[i] AS metric,
       TRY_CAST(n.f[i] AS DOUBLE) AS value
FROM n JOIN n h ON h.header AND NOT n.header AND (h.host_id, h.captured_at, h.sample_no)
    = (n.host_id, n.captured_at, n.sample_no), range(2, len(h.f) + 1) r(i)
"""

HOST_IO_HISTORY_SQL = rf"""
WITH s AS (
    SELECT *, regexp_matches(line, '\s[-+]?\d+(\.\d+)?\s*$') AS data,
           first_value(regexp_extract(line, '\d\d/\d\d/\d{{4}}'))
               OVER (PARTITION BY host_id, captured_at, command ORDER BY line_no) AS date
    FROM ({_IO_LINES}) WHERE command IN ('sar -b', 'sar -d', 'sar -n DEV')
),
n AS (
    SELECT *, count(*) FILTER (WHERE NOT data)
        OVER (PARTITION BY host_id, captured_at, command ORDER BY line_no) AS section
    FROM s WHERE date <> '' AND regexp_matches(line, '^\d\d:\d\d:\d\d [AP]M\s') AND line NOT LIKE '%LINUX RESTART%'
)
SELECT n.host_id, n.captured_at,
       CASE n.command WHEN 'sar -b' THEN 'iops' WHEN 'sar -d' THEN 'disk' ELSE 'network' END AS series,
       timezone('UTC', strptime(n.date || ' ' || n.f[1] || ' ' || n.f[2], '%m/%d/%Y %I:%M:%S %p')) AS sample_time,
       n.f[nullif(greatest(coalesce(list_position(h.f, 'DEV'), 0), coalesce(list_position(h.f, 'IFACE'), 0)), 0)]
           AS device,
       h.f[i] AS metric, TRY_CAST(n.f[i] AS DOUBLE) AS value
FROM n JOIN n h ON n.data AND NOT h.data AND (h.host_id, h.captured_at, h.command, h.section)
    = (n.host_id, n.captured_at, n.command, n.section), range(3, len(h.f) + 1) r(i)
WHERE h.f[i] NOT IN ('DEV', 'IFACE')
"""
