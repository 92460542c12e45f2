"""Host telemetry: raw command output parsed into typed tables.

Each captured output is one row holding the whole text of one command.  The
parsers split it into lines with ``split``/``posexplode`` and pick fields with
regular expressions and higher-order array functions, so parsing is a narrow
(shuffle-free) transformation that scales with the number of outputs.  Only the
per-capture summaries shuffle, on (host_id, captured_at).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_day

HKEY = ["host_id", "captured_at"]

TIME_PREFIX = r"^\d\d:\d\d:\d\d [AP]M\s"
NUMERIC_TAIL = r"\s[-+]?\d+(\.\d+)?\s*$"

# Output of these commands feeds each parser (as run by the collector).
VERSION_CMD = "cat /proc/version"
CPU_CMD = "lscpu"
MEMORY_CMD = "free"
DF_CMD = "df -h"
SAR_SERIES = {"sar -u": "cpu", "sar -q": "load", "sar -r": "memory"}
VMSTAT_CMD = "vmstat 1 5"
NETSTAT_CMD = "netstat -nat"
PS_CMD = "ps -aux"


def text_lines(col: str = "output") -> Column:
    return F.split(F.regexp_replace(F.col(col), "\r", ""), "\n")


def fields(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _output_of(outputs: DataFrame, command: str) -> DataFrame:
    return outputs.where((F.col("command") == command) & F.col("output").isNotNull())


def _first_match(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _facts() -> dict[str, Column]:
    """Kernel, OS family, CPUs, model and memory, each from the output of its own command."""
    text = F.col("output")

    def only(command: str, value: Column) -> Column:
        return F.when(F.col("command") == command, value)

    family = (
        F.when(text.contains("Red Hat"), "redhat").when(text.contains("Ubuntu"), "ubuntu").otherwise("other")
    )
    return {
        "kernel": only(VERSION_CMD, _first_match(text, r"Linux version (\S+)")),
        "os_family": only(VERSION_CMD, F.when(text.isNotNull(), family)),
        "cpus": only(CPU_CMD, _first_match(text, r"(?m)^CPU\(s\):\s*(\d+)").cast("int")),
        "model": only(CPU_CMD, F.trim(_first_match(text, r"(?m)^Model name:[ \t]*([^\n]*)"))),
        "mem_total_kb": only(MEMORY_CMD, _first_match(text, r"(?m)^Mem:\s+(\d+)").cast("bigint")),
        "swap_total_kb": only(MEMORY_CMD, _first_match(text, r"(?m)^Swap:\s+(\d+)").cast("bigint")),
    }


def host_inventory(outputs: DataFrame) -> DataFrame:
    """Kernel, OS family, CPUs, model and memory per host capture.

    Each output row is parsed where it lies (a narrow step) and only the few
    parsed fields are gathered per capture, so the command texts never shuffle.
    """
    facts = _facts()
    parsed = outputs.select(*HKEY, *[value.alias(name) for name, value in facts.items()])
    return parsed.groupBy(*HKEY).agg(*[F.max(name).alias(name) for name in facts])


def size_bytes(text: Column) -> Column:
    """A df size such as 3.9T or 690G in bytes (powers of 1024, half up)."""
    number = F.regexp_extract(text, r"^(\d+(?:\.\d+)?)([KMGT]?)$", 1)
    unit = F.regexp_extract(text, r"^(\d+(?:\.\d+)?)([KMGT]?)$", 2)
    factor = (
        F.when(unit == "K", F.lit(1024)).when(unit == "M", F.lit(1024 ** 2))
        .when(unit == "G", F.lit(1024 ** 3)).when(unit == "T", F.lit(1024 ** 4)).otherwise(F.lit(1))
    ).cast("decimal(20,0)")
    exact = number.try_cast("decimal(24,6)") * factor
    return F.when(number != "", F.round(exact, 0).cast("bigint"))


def _filesystems(lines: Column) -> Column:
    """The mounted filesystems of a ``df -h`` output."""
    def parsed(f: Column) -> Column:
        return F.struct(
            f[0].alias("filesystem"), f[5].alias("mount"), size_bytes(f[1]).alias("size_bytes"),
            size_bytes(f[2]).alias("used_bytes"), size_bytes(f[3]).alias("avail_bytes"),
            F.regexp_extract(f[4], r"^(\d+)%$", 1).try_cast("int").alias("use_pct"))

    rows = F.filter(F.transform(F.slice(lines, 2, F.size(lines)), fields), lambda f: F.size(f) == 6)
    return F.filter(F.transform(rows, parsed), lambda x: x["size_bytes"].isNotNull() & x["used_bytes"].isNotNull()
                    & x["avail_bytes"].isNotNull() & x["use_pct"].isNotNull())


def host_filesystems(outputs: DataFrame) -> DataFrame:
    """One row per mounted filesystem of each ``df -h`` output."""
    return _output_of(outputs, DF_CMD).select(*HKEY, F.inline(_filesystems(text_lines())))


def clock(time_text: Column, meridiem: Column) -> tuple[Column, Column, Column]:
    parts = F.split(time_text, ":")
    hour = parts[0].cast("int") % 12 + F.when(meridiem == "PM", 12).otherwise(0)
    return hour, parts[1].cast("int"), parts[2].cast("int")


def _dated_series(outputs: DataFrame, *columns: str) -> DataFrame:
    """The ``sar`` outputs with their ``series``, ``date``, column ``names`` and sample lines as ``data``."""
    series = F.create_map(*[x for k, v in SAR_SERIES.items() for x in (F.lit(k), F.lit(v))])
    lines = F.when(F.col("command").isin(list(SAR_SERIES)), text_lines())
    return outputs.select(*columns, series[F.col("command")].alias("series"), lines.alias("lines")).select(
        *columns, "series",
        F.regexp_extract(F.get("lines", F.lit(0)), r"(\d\d)/(\d\d)/(\d{4})", 0).alias("date"),
        fields(F.get(F.filter("lines", lambda l: l.rlike(TIME_PREFIX) & ~l.rlike(NUMERIC_TAIL)), F.lit(0))).alias("names"),
        F.filter("lines", lambda l: l.rlike(TIME_PREFIX) & l.rlike(NUMERIC_TAIL)).alias("data"),
    )


def _readings(tokens: Column) -> Column:
    """The named values of one ``sar`` sample line, which follow its time and, for the CPU, the device."""
    first = F.when(F.col("series") == "cpu", 4).otherwise(3)
    pairs = F.zip_with(
        F.slice(F.col("names"), first, F.size("names")), F.slice(tokens, first, F.size(tokens)),
        lambda name, value: F.struct(name.alias("metric"), value.try_cast("double").alias("value")))
    return F.filter(pairs, lambda p: p["metric"].isNotNull() & p["value"].isNotNull())


def host_history(outputs: DataFrame) -> DataFrame:
    """Long rows of the historical ``sar`` series (cpu, load, memory)."""
    dated = _dated_series(outputs.where(F.col("command").isin(list(SAR_SERIES)) & F.col("output").isNotNull()), *HKEY)
    rows = dated.where((F.col("date") != "") & F.col("names").isNotNull()).select(
        *HKEY, "series", "date", "names", F.explode("data").alias("line"))
    tokens = fields(F.col("line"))
    hour, minute, second = clock(tokens[0], tokens[1])
    d = F.split(F.col("date"), "/")
    stamp = F.make_timestamp(d[2].cast("int"), d[0].cast("int"), d[1].cast("int"), hour, minute, second,
                             F.lit("UTC"))
    return rows.select(*HKEY, "series", stamp.alias("sample_time"),
                       F.when(F.col("series") == "cpu", tokens[2]).alias("device"), F.inline(_readings(tokens)))


def host_samples(outputs: DataFrame) -> DataFrame:
    """Long rows of the one-second ``vmstat`` samples, numbered from 1."""
    src = _output_of(outputs, VMSTAT_CMD).select(*HKEY, text_lines().alias("lines"))
    rows = src.select(
        *HKEY, fields(F.col("lines")[1]).alias("names"),
        F.posexplode(F.filter(F.slice("lines", 3, F.size("lines")), lambda l: F.trim(l) != "")).alias("pos", "line"),
    )
    pairs = F.arrays_zip(F.col("names").alias("metric"), fields(F.col("line")).alias("value"))
    return rows.select(
        *HKEY, (F.col("pos") + 1).cast("int").alias("sample_no"), F.explode(pairs).alias("p")
    ).select(
        *HKEY, "sample_no", F.col("p.metric").alias("metric"), F.col("p.value").try_cast("bigint").alias("value")
    ).where(F.col("metric").isNotNull())


PEER_PATTERN = r"^(.*):([^:]*)$"


def _is_socket(f: Column) -> Column:
    return f[0].startswith("tcp") & (F.size(f) >= 6)


def host_sockets(outputs: DataFrame) -> DataFrame:
    """TCP socket lines of ``netstat -nat`` with peer address, port and state."""
    rows = _output_of(outputs, NETSTAT_CMD).select(*HKEY, F.posexplode(text_lines()).alias("pos", "line"))
    f = fields(F.col("line"))
    peer = f[4]
    return rows.where(_is_socket(f)).select(
        *HKEY, (F.col("pos") + 1).cast("int").alias("line_no"), f[0].alias("protocol"), f[3].alias("local"),
        F.regexp_extract(peer, PEER_PATTERN, 1).alias("peer_address"),
        F.regexp_extract(peer, PEER_PATTERN, 2).try_cast("int").alias("peer_port"),
        f[5].alias("state"),
    )


PS_PATTERN = r"^\s*(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+\S+\s+\S+\s+\S+\s+\S+\s+\S+\s+\S+\s+(\S.*)$"


def _processes(lines: Column) -> Column:
    """The processes of a ``ps -aux`` output."""
    def parsed(line: Column) -> Column:
        user, pid, cpu, memory, command = [F.regexp_extract(line, PS_PATTERN, k) for k in range(1, 6)]
        return F.struct(pid.try_cast("bigint").alias("pid"), user.alias("user"), cpu.try_cast("double").alias("cpu_pct"),
                        memory.try_cast("double").alias("mem_pct"), command.alias("command"))

    rows = F.filter(F.slice(lines, 2, F.size(lines)), lambda line: line.rlike(PS_PATTERN))
    return F.filter(F.transform(rows, parsed), lambda x: x["pid"].isNotNull())


def host_processes(outputs: DataFrame) -> DataFrame:
    """Process lines of ``ps -aux``: user, pid, CPU and memory share, command."""
    return _output_of(outputs, PS_CMD).select(*HKEY, F.inline(_processes(text_lines())))


def connection_states(sockets: DataFrame) -> DataFrame:
    """Sockets per TCP state per host capture."""
    return sockets.groupBy(*HKEY, "state").agg(F.count(F.lit(1)).alias("sockets"))


def connection_peers(sockets: DataFrame) -> DataFrame:
    """Established connections per remote address per host capture, ranked."""
    counts = sockets.where(F.col("state") == "ESTABLISHED").groupBy(*HKEY, "peer_address").agg(
        F.count(F.lit(1)).alias("connections")
    )
    w = Window.partitionBy(*HKEY).orderBy(F.col("connections").desc(), F.col("peer_address").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_processes(processes: DataFrame, by: str, n: int = 5) -> DataFrame:
    """The ``n`` processes with the highest ``by`` share per host capture."""
    w = Window.partitionBy(*HKEY).orderBy(F.col(by).desc(), F.col("pid").asc())
    return (
        processes.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(*HKEY, "rank", "pid", by, "command")
    )


def disk_fill_alerts(filesystems: DataFrame, threshold: int = 90) -> DataFrame:
    """Filesystems at or above ``threshold`` percent in each host's latest df."""
    latest = filesystems.groupBy("host_id").agg(F.max("captured_at").alias("captured_at"))
    rows = filesystems.join(latest, HKEY)
    return rows.where((F.col("use_pct") >= threshold) & (F.col("filesystem") != "tmpfs")).select(
        *HKEY, "mount", "filesystem", "use_pct", "size_bytes", F.col("avail_bytes").alias("free_bytes")
    )


def host_cpu_daily(history: DataFrame) -> DataFrame:
    """Daily mean and peak CPU busy share per host, each sample time once.

    A sample time repeated by several captures takes the latest capture's row.
    """
    idle = history.where(
        (F.col("series") == "cpu") & (F.col("device") == "all") & (F.col("metric") == "%idle")
    )
    per_sample = idle.groupBy("host_id", "sample_time").agg(F.max_by("value", "captured_at").alias("idle"))
    busy = per_sample.select("host_id", utc_day(F.col("sample_time")).alias("day"),
                             (F.lit(100.0) - F.col("idle")).alias("busy"))
    return busy.groupBy("host_id", "day").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("busy").alias("mean_busy_pct"), F.max("busy").alias("max_busy_pct")
    )


def _leading(processes: Column, by: str, n: int = 5) -> Column:
    """The ``n`` processes with the highest ``by`` share, ties by pid."""
    # Null shares come last: a false flag sorts before a true one.
    keyed = F.transform(processes, lambda x: F.struct(
        x[by].isNull().alias("unknown"), (-x[by]).alias("falling"), x["pid"].alias("pid"), x[by].alias(by),
        x["command"].alias("command")))
    return F.transform(F.slice(F.array_sort(keyed), 1, n), lambda x: F.struct(
        x["pid"].alias("pid"), x[by].alias(by), x["command"].alias("command")))


def host_summaries(outputs: DataFrame) -> DataFrame:
    """``host_report`` with the number of commands that gave output (``sections``) and that ``failed``.

    Every output is parsed where it lies into the part of the report that it holds, and these parts
    are gathered once per capture: one scan, and no command text is shuffled.
    """
    def only(command: str, value: Column) -> Column:
        return F.when(F.col("command") == command, value)

    parsed = _dated_series(outputs, *HKEY, "command", "output").withColumn("lines", text_lines()).withColumn(
        "processes", only(PS_CMD, _processes(F.col("lines")))).withColumn(
        "socket_states", only(NETSTAT_CMD, F.transform(
            F.filter(F.transform("lines", fields), _is_socket), lambda f: f[5])))
    states = F.transform(F.array_distinct("socket_states"), lambda s: F.struct(
        s.alias("state"), F.size(F.filter("socket_states", lambda x: x == s)).cast("bigint").alias("sockets")))
    points = F.aggregate("data", F.lit(0).cast("bigint"), lambda n, line: n + F.size(_readings(fields(line))))
    samples = F.size(F.filter(F.slice("lines", 3, F.size("lines")), lambda line: F.trim(line) != ""))
    filesystems = F.array_sort(F.transform(_filesystems(F.col("lines")), lambda x: F.struct(
        *[x[name].alias(name) for name in ("mount", "size_bytes", "used_bytes", "use_pct")])))
    parts = _facts() | {
        "filesystems": only(DF_CMD, filesystems),
        "states": states,
        "top_cpu": _leading(F.col("processes"), "cpu_pct"),
        "top_memory": _leading(F.col("processes"), "mem_pct"),
        "samples": only(VMSTAT_CMD, F.when(F.size("lines") > 1, samples)),
    }
    dated = (F.col("date") != "") & F.col("names").isNotNull()
    gathered = parsed.select(*HKEY, "output", *[value.alias(name) for name, value in parts.items()],
                             F.when(dated, points).alias("history_points")).groupBy(*HKEY).agg(
        *[F.max(name).alias(name) for name in parts], F.sum("history_points").alias("history_points"),
        F.count("output").cast("int").alias("sections"), F.count_if(F.col("output").isNull()).cast("int").alias("failed"))

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast(gathered.schema[name].dataType))

    return gathered.select(
        *HKEY, "kernel", "os_family", "cpus", "mem_total_kb", filled("filesystems").alias("filesystems"),
        F.map_from_entries(filled("states")).alias("states"), filled("top_cpu").alias("top_cpu"),
        filled("top_memory").alias("top_memory"), F.coalesce("history_points", F.lit(0).cast("bigint")).alias("history_points"),
        F.coalesce("samples", F.lit(0)).alias("samples"), "sections", "failed",
    )


def host_report(outputs: DataFrame) -> DataFrame:
    """One record per host capture: facts, filesystems, connections, top processes."""
    return host_summaries(outputs).drop("sections", "failed")


# Reference SQL (DuckDB) for the host parsers; tests compare it with the plans.
# ``_LINES`` numbers every line of every non-null output from 1.
_LINES = """
    SELECT host_id, captured_at, command,
           unnest(string_split(replace(output, chr(13), ''), chr(10))) AS line,
           unnest(range(1, len(string_split(replace(output, chr(13), ''), chr(10))) + 1)) AS line_no
    FROM (SELECT DISTINCT * FROM host_outputs) WHERE output IS NOT NULL
"""
_SPLIT = r"regexp_split_to_array(trim(line), '\s+')"

HOST_SOCKETS_SQL = f"""
SELECT host_id, captured_at, CAST(line_no AS INTEGER) AS line_no, f[1] AS protocol, f[4] AS local,
       regexp_extract(f[5], '^(.*):([^:]*)$', 1) AS peer_address,
       TRY_CAST(regexp_extract(f[5], '^(.*):([^:]*)$', 2) AS INTEGER) AS peer_port, f[6] AS state
FROM (SELECT *, {_SPLIT} AS f FROM ({_LINES}) WHERE command = 'netstat -nat')
WHERE starts_with(f[1], 'tcp') AND len(f) >= 6
"""

CONNECTION_STATES_SQL = f"""
SELECT host_id, captured_at, state, count(*) AS sockets FROM ({HOST_SOCKETS_SQL}) GROUP BY ALL
"""

CONNECTION_PEERS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY host_id, captured_at ORDER BY connections DESC, peer_address)
               AS INTEGER) AS rank
FROM (SELECT host_id, captured_at, peer_address, count(*) AS connections
      FROM ({HOST_SOCKETS_SQL}) WHERE state = 'ESTABLISHED' GROUP BY ALL)
"""

HOST_PROCESSES_SQL = rf"""
SELECT host_id, captured_at, TRY_CAST(f[2] AS BIGINT) AS pid, f[1] AS "user", TRY_CAST(f[3] AS DOUBLE) AS cpu_pct,
       TRY_CAST(f[4] AS DOUBLE) AS mem_pct, regexp_extract(line, '^\s*(?:\S+\s+){{10}}(\S.*)$', 1) AS command
FROM (SELECT *, {_SPLIT} AS f FROM ({_LINES}) WHERE command = 'ps -aux')
WHERE line_no > 1 AND regexp_matches(line, '^\s*(?:\S+\s+){{10}}\S') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def _top_processes_sql(by: str) -> str:
    return f"""
SELECT host_id, captured_at, CAST(rank AS INTEGER) AS rank, pid, {by}, command FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, captured_at ORDER BY {by} DESC, pid) AS rank
    FROM ({HOST_PROCESSES_SQL})
) WHERE rank <= 5
"""


TOP_CPU_PROCESSES_SQL = _top_processes_sql("cpu_pct")
TOP_MEMORY_PROCESSES_SQL = _top_processes_sql("mem_pct")

_BYTES = r"""(CASE WHEN regexp_full_match({c}, '\d+(\.\d+)?[KMGT]?')
    THEN CAST(round(CAST(regexp_extract({c}, '^(\d+(?:\.\d+)?)', 1) AS DECIMAL(24, 6))
         * CASE right({c}, 1) WHEN 'K' THEN 1024 WHEN 'M' THEN 1048576 WHEN 'G' THEN 1073741824
                              WHEN 'T' THEN 1099511627776 ELSE 1 END, 0) AS BIGINT) END)"""

HOST_FILESYSTEMS_SQL = rf"""
SELECT * FROM (
    SELECT host_id, captured_at, f[1] AS filesystem, f[6] AS mount, {_BYTES.format(c="f[2]")} AS size_bytes,
           {_BYTES.format(c="f[3]")} AS used_bytes, {_BYTES.format(c="f[4]")} AS avail_bytes,
           TRY_CAST(regexp_extract(f[5], '^(\d+)%$', 1) AS INTEGER) AS use_pct
    FROM (SELECT *, {_SPLIT} AS f FROM ({_LINES}) WHERE command = 'df -h')
    WHERE line_no > 1 AND len(f) = 6
) WHERE size_bytes IS NOT NULL AND used_bytes IS NOT NULL AND avail_bytes IS NOT NULL AND use_pct IS NOT NULL
"""

DISK_FILL_ALERTS_SQL = f"""
WITH fs AS ({HOST_FILESYSTEMS_SQL})
SELECT host_id, captured_at, mount, filesystem, use_pct, size_bytes, avail_bytes AS free_bytes
FROM fs WHERE captured_at = (SELECT max(captured_at) FROM fs f2 WHERE f2.host_id = fs.host_id)
  AND use_pct >= 90 AND filesystem <> 'tmpfs'
"""

HOST_INVENTORY_SQL = r"""
SELECT host_id, captured_at,
       max(nullif(regexp_extract(output, 'Linux version (\S+)', 1), '')) FILTER (WHERE command = 'cat /proc/version')
           AS kernel,
       max(CASE WHEN output LIKE '%Red Hat%' THEN 'redhat' WHEN output LIKE '%Ubuntu%' THEN 'ubuntu' ELSE 'other' END)
           FILTER (WHERE command = 'cat /proc/version' AND output IS NOT NULL) AS os_family,
       max(TRY_CAST(nullif(regexp_extract(output, '(?m)^CPU\(s\):\s*(\d+)', 1), '') AS INTEGER))
           FILTER (WHERE command = 'lscpu') AS cpus,
       max(trim(nullif(regexp_extract(output, '(?m)^Model name:[ \t]*([^\n]*)', 1), '')))
           FILTER (WHERE command = 'lscpu') AS model,
       max(TRY_CAST(nullif(regexp_extract(output, '(?m)^Mem:\s+(\d+)', 1), '') AS BIGINT))
           FILTER (WHERE command = 'free') AS mem_total_kb,
       max(TRY_CAST(nullif(regexp_extract(output, '(?m)^Swap:\s+(\d+)', 1), '') AS BIGINT))
           FILTER (WHERE command = 'free') AS swap_total_kb
FROM (SELECT DISTINCT * FROM host_outputs) GROUP BY ALL
"""

HOST_SAMPLES_SQL = rf"""
WITH v AS (SELECT * FROM ({_LINES}) WHERE command = 'vmstat 1 5'),
names AS (SELECT host_id, captured_at, {_SPLIT} AS names FROM v WHERE line_no = 2),
samples AS (
    SELECT host_id, captured_at, {_SPLIT} AS f,
           row_number() OVER (PARTITION BY host_id, captured_at ORDER BY line_no) AS sample_no
    FROM v WHERE line_no > 2 AND trim(line) <> ''
)
SELECT s.host_id, s.captured_at, CAST(s.sample_no AS INTEGER) AS sample_no, n.names[i] AS metric,
       TRY_CAST(s.f[i] AS BIGINT) AS value
FROM samples s JOIN names n USING (host_id, captured_at), range(1, len(n.names) + 1) r(i)
"""

HOST_HISTORY_SQL = rf"""
WITH s AS (
    SELECT *, CASE command WHEN 'sar -u' THEN 'cpu' WHEN 'sar -q' THEN 'load' ELSE 'memory' END AS series
    FROM ({_LINES}) WHERE command IN ('sar -u', 'sar -q', 'sar -r')
),
d AS (SELECT host_id, captured_at, command, regexp_extract(line, '(\d\d)/(\d\d)/(\d{{4}})', 0) AS date
      FROM s WHERE line_no = 1),
h AS (
    SELECT host_id, captured_at, command, {_SPLIT.replace("line", "arg_min(line, line_no)")} AS names
    FROM s WHERE regexp_matches(line, '^\d\d:\d\d:\d\d [AP]M\s') AND NOT regexp_matches(line, '\s[-+]?\d+(\.\d+)?\s*$')
    GROUP BY ALL
),
r AS (
    SELECT s.*, {_SPLIT} AS f FROM s
    WHERE regexp_matches(line, '^\d\d:\d\d:\d\d [AP]M\s') AND regexp_matches(line, '\s[-+]?\d+(\.\d+)?\s*$')
),
long AS (
    SELECT r.host_id, r.captured_at, r.series,
           make_timestamptz(CAST(split_part(d.date, '/', 3) AS INTEGER), CAST(split_part(d.date, '/', 1) AS INTEGER),
                            CAST(split_part(d.date, '/', 2) AS INTEGER),
                            CAST(split_part(f[1], ':', 1) AS INTEGER) % 12 + CASE WHEN f[2] = 'PM' THEN 12 ELSE 0 END,
                            CAST(split_part(f[1], ':', 2) AS INTEGER), CAST(split_part(f[1], ':', 3) AS INTEGER), 'UTC')
               AS sample_time,
           CASE WHEN r.series = 'cpu' THEN f[3] END AS device,
           h.names[i] AS metric, TRY_CAST(f[i] AS DOUBLE) AS value
    FROM r JOIN d USING (host_id, captured_at, command) JOIN h USING (host_id, captured_at, command),
         range(CASE WHEN r.series = 'cpu' THEN 4 ELSE 3 END, greatest(len(h.names), len(f)) + 1) t(i)
    WHERE d.date <> ''
)
SELECT * FROM long WHERE metric IS NOT NULL AND value IS NOT NULL
"""

HOST_CPU_DAILY_SQL = f"""
WITH s AS (
    SELECT host_id, sample_time, arg_max(value, captured_at) AS idle FROM ({HOST_HISTORY_SQL})
    WHERE series = 'cpu' AND device = 'all' AND metric = '%idle' GROUP BY ALL
)
SELECT host_id, CAST(timezone('UTC', sample_time) AS DATE) AS day, count(*) AS samples,
       avg(100.0 - idle) AS mean_busy_pct, max(100.0 - idle) AS max_busy_pct
FROM s GROUP BY ALL
"""
