"""Capacity analyses over table catalogues (one catalogue per capture run).

A catalogue is bounded by the number of tables of one server, so every
per-capture aggregation here shuffles on ``capture_id`` once, after the copy
removal has already partitioned the catalogue by it; the results are joined to
the (much smaller) capture list only after aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import ratio_half_up
from fleetscope.operators.settings import whole_setting

MIB = 1_048_576
GIB = 1024 ** 3


def _is_base(col: str = "table_type") -> Column:
    return F.lower(F.col(col)) == F.lit("base table")


def _with_capture(df: DataFrame, captures: DataFrame | None) -> DataFrame:
    """Attach instance and capture time; without a capture list (callers that
    only need the capture id) the columns stay null and no join is planned."""
    if captures is None:
        return df.select("*", F.lit(None).cast("string").alias("instance_id"),
                         F.lit(None).cast("timestamp").alias("captured_at"))
    keys = captures.select("capture_id", "instance_id", "captured_at")
    return df.join(keys, "capture_id", "left")


def schema_sizes(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Data and index MiB (half up, 2 places) per capture and schema, all types."""
    agg = catalog.groupBy("capture_id", "table_schema").agg(
        F.sum("data_length").alias("d"), F.sum("index_length").alias("i")
    )
    out = agg.select(
        "capture_id", "table_schema",
        ratio_half_up(F.col("d"), F.lit(MIB), 2).alias("data_mib"),
        ratio_half_up(F.col("i"), F.lit(MIB), 2).alias("index_mib"),
    )
    return _with_capture(out, captures).select(
        "capture_id", "instance_id", "captured_at", "table_schema", "data_mib", "index_mib"
    )


def engine_counts(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Tables per capture, table type and engine (engine compared in lower case)."""
    agg = catalog.groupBy("capture_id", "table_type", F.lower("engine").alias("engine")).agg(
        F.count(F.lit(1)).alias("tables")
    )
    return _with_capture(agg, captures).select(
        "capture_id", "instance_id", "captured_at", "table_type", "engine", "tables"
    )


def _pct(num: Column, den: Column) -> Column:
    # A share rounded half up to 2 places, times 100: a whole percent.
    return ratio_half_up(num * F.lit(100), den, 0)


def base_table_sums(catalog: DataFrame, engines: list[str]) -> DataFrame:
    """Per capture: base-table data and index bytes, in all and per engine.

    One aggregation serves the size summary and every engine report.  ``d``
    and ``i`` are null when the capture has no base table with a length; the
    per-engine sums are 0 when the engine has none.
    """
    base = _is_base()
    zero = F.lit(0).cast("bigint")
    aggs = [F.sum(F.when(base, F.col("data_length"))).alias("d"),
            F.sum(F.when(base, F.col("index_length"))).alias("i")]
    for e in engines:
        mine = base & (F.lower(F.col("engine")) == F.lit(e.lower()))
        aggs += [F.coalesce(F.sum(F.when(mine, F.col("data_length"))), zero).alias(f"{e}_d"),
                 F.coalesce(F.sum(F.when(mine, F.col("index_length"))), zero).alias(f"{e}_i")]
    return catalog.groupBy("capture_id").agg(*aggs)


def size_columns() -> dict[str, Column]:
    """Total, data and index GiB (half up, 4 places) and whole-percent shares of ``base_table_sums``."""
    return _sizes(F.col("d"), F.col("i"))


def _sizes(d: Column, i: Column) -> dict[str, Column]:
    return {
        "total_gib": ratio_half_up(d + i, F.lit(GIB), 4),
        "data_gib": ratio_half_up(d, F.lit(GIB), 4),
        "index_gib": ratio_half_up(i, F.lit(GIB), 4),
        "index_pct": _pct(i, d + i),
        "data_pct": _pct(d, d + i),
    }


def engine_columns(engine: str) -> dict[str, Column]:
    """One engine's GiB, its within-engine shares and its shares of all base tables.

    Within-engine shares divide by the engine's own total; the shares of all
    data and indexes divide by the base-table totals (0 when there are none).
    """
    zero = F.lit(0).cast("bigint")
    d, i = F.col(f"{engine}_d"), F.col(f"{engine}_i")
    return _sizes(d, i) | {
        "share_of_index_pct": _pct(i, F.coalesce(F.col("i"), zero)),
        "share_of_data_pct": _pct(d, F.coalesce(F.col("d"), zero)),
    }


def _named(sums: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return sums.select("capture_id", *[value.alias(name) for name, value in measures.items()])


def size_summary(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Total, data and index GiB of base tables per capture, with shares."""
    out = _named(base_table_sums(catalog, []), size_columns())
    return _with_capture(out, captures).select(
        "capture_id", "instance_id", "captured_at", "total_gib", "data_gib", "index_gib",
        "index_pct", "data_pct",
    )


def engine_sizes(catalog: DataFrame, captures: DataFrame, engine: str) -> DataFrame:
    """Base-table sizes of one storage engine per capture and its shares."""
    out = _named(base_table_sums(catalog, [engine]), engine_columns(engine))
    return _with_capture(out, captures).select(
        "capture_id", "instance_id", "captured_at", "total_gib", "data_gib", "index_gib",
        "index_pct", "data_pct", "share_of_index_pct", "share_of_data_pct",
    )


def largest_tables(catalog: DataFrame, captures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest tables per capture by rounded data MiB, then rounded
    index MiB (nulls last), then schema and name."""
    sized = catalog.select(
        "capture_id", "table_schema", "table_name", "table_rows",
        ratio_half_up(F.col("data_length"), F.lit(MIB), 2).alias("data_mib"),
        ratio_half_up(F.col("index_length"), F.lit(MIB), 2).alias("index_mib"),
    )
    w = Window.partitionBy("capture_id").orderBy(
        F.col("data_mib").desc_nulls_last(), F.col("index_mib").desc_nulls_last(),
        F.col("table_schema").asc(), F.col("table_name").asc(),
    )
    top = sized.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return _with_capture(top, captures).select(
        "capture_id", "instance_id", "captured_at", "rank", "table_schema", "table_name",
        "table_rows", "data_mib", "index_mib",
    )


def catalogue_bytes(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Base-table bytes (data plus index, nulls skipped) per catalogue capture."""
    base = _is_base()
    zero = F.lit(0).cast("bigint")
    agg = catalog.groupBy("capture_id").agg(
        (F.coalesce(F.sum(F.when(base, F.col("data_length"))), zero)
         + F.coalesce(F.sum(F.when(base, F.col("index_length"))), zero)).alias("bytes")
    )
    return agg.join(captures.select("capture_id", "instance_id", "captured_at"), "capture_id")


def capacity_growth(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Base-table growth per instance between its first and last catalogue."""
    per = catalogue_bytes(catalog, captures)
    agg = per.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("catalogues"),
        F.min_by(F.struct("captured_at", "bytes"), F.col("captured_at")).alias("first"),
        F.max_by(F.struct("captured_at", "bytes"), F.col("captured_at")).alias("last"),
    )
    seconds = F.unix_micros(F.col("last.captured_at")) - F.unix_micros(F.col("first.captured_at"))
    days = seconds / F.lit(86_400_000_000.0)
    growth = F.col("last.bytes") - F.col("first.bytes")
    return agg.select(
        "instance_id", "catalogues",
        F.col("first.captured_at").alias("first_at"), F.col("last.captured_at").alias("last_at"),
        F.col("first.bytes").alias("first_bytes"), F.col("last.bytes").alias("last_bytes"),
        growth.alias("growth_bytes"), days.alias("days"),
        F.when(days != 0, growth / days).alias("bytes_per_day"),
    )


def disk_runway(data_dirs: DataFrame, filesystems: DataFrame, growth: DataFrame) -> DataFrame:
    """Days until each disk that holds data directories is full at the databases' present growth.

    ``data_dirs`` has ``instance_id``, ``host_id`` and ``datadir``. A directory lies on the deepest
    mount above it in its host's latest list of filesystems. A host has a handful of mounts, so each
    directory meets all of its host's.
    """
    latest = filesystems.groupBy("host_id").agg(F.max("captured_at").alias("captured_at"))
    mounts = filesystems.join(latest, ["host_id", "captured_at"]).select(
        "host_id", "captured_at", "mount", "avail_bytes", F.rtrim(F.col("mount"), F.lit("/")).alias("above"))
    folder = F.concat(F.rtrim(F.col("datadir"), F.lit("/")), F.lit("/"))
    placed = data_dirs.join(mounts, "host_id").where(
        F.startswith(folder, F.concat("above", F.lit("/")))).groupBy("host_id", "instance_id").agg(
        F.max_by(F.struct("mount", "captured_at", "avail_bytes"), F.struct(F.length("above"), "mount", "avail_bytes"))
        .alias("disk"))
    per_disk = placed.join(growth.select("instance_id", "bytes_per_day"), "instance_id", "left").groupBy(
        "host_id", "disk.mount", "disk.captured_at", "disk.avail_bytes").agg(
        F.count(F.lit(1)).alias("instances"), F.sum("bytes_per_day").alias("bytes_per_day"))
    return per_disk.select(
        "host_id", "mount", "captured_at", "instances", "avail_bytes", "bytes_per_day",
        F.when(F.col("bytes_per_day") > 0, F.col("avail_bytes") / F.col("bytes_per_day")).alias("days_left"))


def disk_runway_sql(filesystems_sql: str) -> str:
    """Reference SQL (DuckDB) for ``disk_runway`` over the telemetry tables."""
    return f"""
WITH v AS (
    SELECT capture_id, arg_max_null(value, line_no) AS datadir FROM setting_lines
    WHERE dump = 'variables' AND name = 'datadir' GROUP BY ALL
),
d AS (
    SELECT instance_id, arg_max(datadir, captured_at) AS datadir
    FROM v JOIN capture_runs USING (capture_id) WHERE error IS NULL AND datadir IS NOT NULL GROUP BY ALL
),
fs AS ({filesystems_sql}),
m AS (
    SELECT d.instance_id, fs.*, row_number() OVER (PARTITION BY d.instance_id ORDER BY length(mount) DESC) AS place
    FROM d JOIN db_instances USING (instance_id) JOIN fs USING (host_id)
    WHERE captured_at = (SELECT max(captured_at) FROM fs f2 WHERE f2.host_id = fs.host_id)
      AND (mount = '/' OR rtrim(datadir, '/') = rtrim(mount, '/') OR starts_with(datadir, rtrim(mount, '/') || '/'))
)
SELECT host_id, mount, captured_at, count(*) AS instances, avail_bytes, sum(bytes_per_day) AS bytes_per_day,
       CASE WHEN sum(bytes_per_day) > 0 THEN avail_bytes / sum(bytes_per_day) END AS days_left
FROM m LEFT JOIN ({CAPACITY_GROWTH_SQL}) USING (instance_id) WHERE place = 1 GROUP BY host_id, mount, captured_at, avail_bytes
"""


# Server memory: one shared buffer, and three that every connection may allocate.
SHARED_BUFFER = "innodb_buffer_pool_size"
CONNECTION_BUFFERS = ("sort_buffer_size", "read_rnd_buffer_size", "join_buffer_size")


def memory_headroom(instances: DataFrame, peaks: DataFrame, memory: DataFrame) -> DataFrame:
    """Memory that each host's servers may take with all connections open, beside what the host has.

    ``peaks`` has ``peak`` and ``suggested_peak`` bytes per instance, null or missing where the
    settings don't tell; such instances count as ``unknown``. ``memory`` has the rows of host
    inventories; each host's latest one with a memory size counts.
    """
    sizes = memory.where("mem_total_kb is not null").groupBy("host_id").agg(
        (F.max_by("mem_total_kb", "captured_at") * 1024).alias("memory_bytes"))
    hosts = instances.where("host_id is not null").select("instance_id", "host_id").join(
        peaks, "instance_id", "left").groupBy("host_id").agg(
        F.count(F.lit(1)).alias("instances"), F.count_if(F.col("peak").isNull()).alias("unknown"),
        F.sum("peak").alias("peak_bytes"), F.sum("suggested_peak").alias("suggested_peak_bytes"))
    return hosts.join(sizes, "host_id", "left").select(
        "host_id", "instances", "unknown", "peak_bytes", "suggested_peak_bytes", "memory_bytes",
        F.try_divide("peak_bytes", "memory_bytes").alias("peak_ratio"),
        F.try_divide("suggested_peak_bytes", "memory_bytes").alias("suggested_ratio"))


def connection_peaks(snapshots: DataFrame, limits: DataFrame) -> DataFrame:
    """Peak memory per snapshot at its connection limit and at the suggested one.

    ``limits`` is the connection check of the same snapshots; its suggestion counts where it is severe.
    """
    per_connection = reduce(F.try_add, [whole_setting("variables", name) for name in CONNECTION_BUFFERS])

    def peak(connections: Column) -> Column:
        return F.try_add(whole_setting("variables", SHARED_BUFFER), F.try_multiply(connections, per_connection))

    limit = whole_setting("variables", "max_connections")
    return snapshots.join(limits.select("capture_id", "severity", "suggested"), "capture_id").select(
        "instance_id", peak(limit).alias("peak"),
        peak(F.when(F.col("severity") == 2, F.col("suggested")).otherwise(limit)).alias("suggested_peak"))


def memory_headroom_sql(limits_sql: str, inventory_sql: str) -> str:
    """Reference SQL (DuckDB) for ``memory_headroom`` over the telemetry tables."""
    names = (SHARED_BUFFER, *CONNECTION_BUFFERS)
    values = ", ".join(f"try_cast(max(value) FILTER (WHERE name = '{n}') AS BIGINT) AS {n}" for n in names)
    each = " + ".join(CONNECTION_BUFFERS)
    return f"""
WITH v AS (
    SELECT capture_id, {values}
    FROM (SELECT capture_id, name, arg_max_null(value, line_no) AS value FROM setting_lines
          WHERE dump = 'variables' GROUP BY ALL)
    WHERE regexp_full_match(trim(value), '[+-]?[0-9]+') GROUP BY ALL
),
c AS (SELECT * FROM ({limits_sql})
      QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY captured_at DESC, capture_id DESC) = 1),
p AS (SELECT instance_id, {SHARED_BUFFER} + max_connections * ({each}) AS peak,
             {SHARED_BUFFER} + CASE WHEN severity = 2 THEN suggested ELSE max_connections END * ({each}) AS suggested_peak
      FROM c JOIN v USING (capture_id)),
m AS (SELECT host_id, 1024 * arg_max(mem_total_kb, captured_at) AS memory_bytes FROM ({inventory_sql}) GROUP BY ALL)
SELECT host_id, count(*) AS instances, count(*) FILTER (WHERE peak IS NULL) AS unknown,
       CAST(sum(peak) AS BIGINT) AS peak_bytes, CAST(sum(suggested_peak) AS BIGINT) AS suggested_peak_bytes, memory_bytes,
       sum(peak) / nullif(memory_bytes, 0) AS peak_ratio, sum(suggested_peak) / nullif(memory_bytes, 0) AS suggested_ratio
FROM db_instances LEFT JOIN p USING (instance_id) LEFT JOIN m USING (host_id)
WHERE host_id IS NOT NULL GROUP BY host_id, memory_bytes
"""


def _catalogue_captures(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    ids = catalog.select("capture_id").distinct()
    return ids.join(captures.select("capture_id", "instance_id", "captured_at"), "capture_id")


def fleet_engine_mix(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Table count and bytes per engine over each instance's latest catalogue."""
    cats = _catalogue_captures(catalog, captures)
    latest = cats.groupBy("instance_id").agg(
        F.max_by("capture_id", "captured_at").alias("capture_id")
    )
    rows = catalog.join(latest, "capture_id")
    return rows.groupBy(F.lower("engine").alias("engine")).agg(
        F.count_distinct("instance_id").alias("instances"),
        F.count(F.lit(1)).alias("tables"),
        F.sum("data_length").alias("data_bytes"),
        F.sum("index_length").alias("index_bytes"),
    )


def catalog_changes(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Tables added or dropped between consecutive catalogues of an instance.

    Each catalogue is paired with its predecessor by a window over the narrow
    list of catalogue captures; the two table sets meet in one full outer join
    on (capture, schema, name), so no pair of catalogues is ever crossed.
    """
    cats = _catalogue_captures(catalog, captures)
    w = Window.partitionBy("instance_id").orderBy("captured_at", "capture_id")
    pairs = cats.select(
        "instance_id", "capture_id", F.lag("capture_id").over(w).alias("previous_capture_id")
    ).where(F.col("previous_capture_id").isNotNull())
    names = catalog.select("capture_id", "table_schema", "table_name")
    current = names.join(pairs, "capture_id").select(
        "instance_id", "capture_id", "previous_capture_id", "table_schema", "table_name",
        F.lit(True).alias("in_current"),
    )
    previous = names.join(
        pairs.withColumnRenamed("capture_id", "next_id"),
        names["capture_id"] == F.col("previous_capture_id"),
    ).select(
        "instance_id", F.col("next_id").alias("capture_id"), "previous_capture_id",
        "table_schema", "table_name", F.lit(True).alias("in_previous"),
    )
    keys = ["instance_id", "capture_id", "previous_capture_id", "table_schema", "table_name"]
    both = current.join(previous, keys, "full_outer")
    return both.where(F.col("in_current").isNull() | F.col("in_previous").isNull()).select(
        *keys, F.when(F.col("in_current").isNull(), "dropped").otherwise("added").alias("change")
    )


# Reference SQL (DuckDB) for the per-capture size reports.
SCHEMA_SIZES_SQL = """
WITH c AS (SELECT DISTINCT * FROM table_catalog),
a AS (
    SELECT capture_id, table_schema,
           CAST(sum(data_length) AS HUGEINT) AS d, CAST(sum(index_length) AS HUGEINT) AS i
    FROM c GROUP BY ALL
)
SELECT a.capture_id, r.instance_id, r.captured_at, a.table_schema,
       CAST((2 * d * 100 + 1048576) // (2 * 1048576) AS DOUBLE) / 100 AS data_mib,
       CAST((2 * i * 100 + 1048576) // (2 * 1048576) AS DOUBLE) / 100 AS index_mib
FROM a LEFT JOIN capture_runs r USING (capture_id)
"""

ENGINE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM table_catalog)
SELECT c.capture_id, r.instance_id, r.captured_at, table_type, lower(engine) AS engine,
       count(*) AS tables
FROM c LEFT JOIN capture_runs r USING (capture_id)
GROUP BY ALL
"""

LARGEST_TABLES_SQL = """
WITH c AS (SELECT DISTINCT * FROM table_catalog),
s AS (
    SELECT capture_id, table_schema, table_name, table_rows,
           CAST((2 * CAST(data_length AS HUGEINT) * 100 + 1048576) // (2 * 1048576) AS DOUBLE) / 100 AS data_mib,
           CAST((2 * CAST(index_length AS HUGEINT) * 100 + 1048576) // (2 * 1048576) AS DOUBLE) / 100 AS index_mib
    FROM c
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY data_mib DESC NULLS LAST,
        index_mib DESC NULLS LAST, table_schema, table_name) AS rank
    FROM s
)
SELECT r.capture_id, k.instance_id, k.captured_at, CAST(rank AS INTEGER) AS rank, table_schema,
       table_name, table_rows, data_mib, index_mib
FROM r LEFT JOIN capture_runs k USING (capture_id)
WHERE rank <= 10
"""

# Half-up rounding of a whole-number ratio in DuckDB: (2*n*10^p + d) // (2*d).
_GIB_4 = "CAST((2 * CAST({n} AS HUGEINT) * 10000 + 1073741824) // 2147483648 AS DOUBLE) / 10000"
_PCT = ("CASE WHEN {d} <> 0 THEN CAST((2 * CAST({n} AS HUGEINT) * 100 + {d}) // (2 * CAST({d} AS HUGEINT))"
        " AS DOUBLE) END")

SIZE_SUMMARY_SQL = f"""
WITH a AS (
    SELECT capture_id,
           sum(data_length) FILTER (WHERE lower(table_type) = 'base table') AS d,
           sum(index_length) FILTER (WHERE lower(table_type) = 'base table') AS i
    FROM table_catalog GROUP BY ALL
)
SELECT a.capture_id, r.instance_id, r.captured_at,
       {_GIB_4.format(n="(d + i)")} AS total_gib, {_GIB_4.format(n="d")} AS data_gib,
       {_GIB_4.format(n="i")} AS index_gib,
       {_PCT.format(n="i", d="(d + i)")} AS index_pct, {_PCT.format(n="d", d="(d + i)")} AS data_pct
FROM a LEFT JOIN capture_runs r USING (capture_id)
"""


def _engine_sizes_sql(engine: str) -> str:
    return f"""
WITH a AS (
    SELECT capture_id,
           coalesce(sum(data_length) FILTER (WHERE lower(table_type) = 'base table'
                                              AND lower(engine) = '{engine}'), 0) AS ed,
           coalesce(sum(index_length) FILTER (WHERE lower(table_type) = 'base table'
                                               AND lower(engine) = '{engine}'), 0) AS ei,
           coalesce(sum(data_length) FILTER (WHERE lower(table_type) = 'base table'), 0) AS d,
           coalesce(sum(index_length) FILTER (WHERE lower(table_type) = 'base table'), 0) AS i
    FROM table_catalog GROUP BY ALL
)
SELECT a.capture_id, r.instance_id, r.captured_at,
       {_GIB_4.format(n="(ed + ei)")} AS total_gib, {_GIB_4.format(n="ed")} AS data_gib,
       {_GIB_4.format(n="ei")} AS index_gib,
       {_PCT.format(n="ei", d="(ed + ei)")} AS index_pct, {_PCT.format(n="ed", d="(ed + ei)")} AS data_pct,
       {_PCT.format(n="ei", d="i")} AS share_of_index_pct, {_PCT.format(n="ed", d="d")} AS share_of_data_pct
FROM a LEFT JOIN capture_runs r USING (capture_id)
"""


INNODB_SIZES_SQL = _engine_sizes_sql("innodb")
MYISAM_SIZES_SQL = _engine_sizes_sql("myisam")

_CATALOGUES_SQL = """
    SELECT c.capture_id, r.instance_id, r.captured_at,
           coalesce(sum(data_length) FILTER (WHERE lower(table_type) = 'base table'), 0)
           + coalesce(sum(index_length) FILTER (WHERE lower(table_type) = 'base table'), 0) AS bytes
    FROM table_catalog c JOIN capture_runs r USING (capture_id) GROUP BY ALL
"""

CAPACITY_GROWTH_SQL = f"""
WITH b AS ({_CATALOGUES_SQL}),
g AS (
    SELECT instance_id, count(*) AS catalogues, min(captured_at) AS first_at, max(captured_at) AS last_at,
           arg_min(bytes, captured_at) AS first_bytes, arg_max(bytes, captured_at) AS last_bytes
    FROM b GROUP BY ALL
)
SELECT instance_id, catalogues, first_at, last_at, first_bytes, last_bytes,
       last_bytes - first_bytes AS growth_bytes,
       (epoch_us(last_at) - epoch_us(first_at)) / 86400e6 AS days,
       CASE WHEN last_at <> first_at
            THEN (last_bytes - first_bytes) / ((epoch_us(last_at) - epoch_us(first_at)) / 86400e6) END
           AS bytes_per_day
FROM g
"""

FLEET_ENGINE_MIX_SQL = f"""
WITH b AS ({_CATALOGUES_SQL}),
latest AS (SELECT instance_id, arg_max(capture_id, captured_at) AS capture_id FROM b GROUP BY ALL)
SELECT lower(engine) AS engine, count(DISTINCT l.instance_id) AS instances, count(*) AS tables,
       sum(data_length) AS data_bytes, sum(index_length) AS index_bytes
FROM table_catalog c JOIN latest l USING (capture_id)
GROUP BY ALL
"""

CATALOG_CHANGES_SQL = f"""
WITH b AS ({_CATALOGUES_SQL}),
p AS (
    SELECT instance_id, capture_id,
           lag(capture_id) OVER (PARTITION BY instance_id ORDER BY captured_at, capture_id) AS previous_capture_id
    FROM b
),
cur AS (SELECT p.*, c.table_schema, c.table_name FROM p JOIN table_catalog c USING (capture_id)
        WHERE previous_capture_id IS NOT NULL),
prev AS (SELECT p.*, c.table_schema, c.table_name FROM p JOIN table_catalog c
         ON c.capture_id = p.previous_capture_id)
SELECT instance_id, capture_id, previous_capture_id, table_schema, table_name, 'added' AS change
FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT instance_id, capture_id, previous_capture_id, table_schema, table_name, 'dropped' AS change
FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
"""
