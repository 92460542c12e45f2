"""Configuration and counter snapshots built from the captured dump lines.

A capture carries two text dumps (``variables`` and ``status``), one row per
line.  ``settings_snapshot`` turns them into two name-to-value maps per
successful capture; every history analysis (rates, restarts, drift) then runs
windows over a narrow projection of the snapshots, never over the maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER_NAME = "Variable_name"
EMPTY_MAP = "map<string,string>"


def _usable_lines(lines: DataFrame) -> DataFrame:
    return lines.where(
        F.col("name").isNotNull()
        & (F.col("name") != F.lit(HEADER_NAME))
        & F.col("dump").isin("variables", "status")
    )


def settings_snapshot(lines: DataFrame, captures: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per successful capture with ``variables`` and ``status`` maps.

    With ``names``, the maps hold these settings only, and no other lines are read. For a repeated name the value on the highest line number wins (it is the
    run-time value); a null value there stays null.  The per-name reduction
    and the per-capture map building share the partitioning on ``capture_id``.
    """
    if names is not None:
        lines = lines.where(F.col("name").isin(names))
    latest = (
        _usable_lines(lines)
        .groupBy("capture_id", "dump", "name")
        .agg(F.max_by("value", "line_no").alias("value"))
    )
    maps = latest.groupBy("capture_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("dump") == "variables", F.struct("name", "value")))
        ).alias("variables"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("dump") == "status", F.struct("name", "value")))
        ).alias("status"),
    )
    empty = F.create_map().cast(EMPTY_MAP)
    good = captures.where(F.col("error").isNull()).select("capture_id", "instance_id", "captured_at")
    return good.join(maps, "capture_id", "left").select(
        "capture_id", "instance_id", "captured_at",
        F.coalesce(F.col("variables"), empty).alias("variables"),
        F.coalesce(F.col("status"), empty).alias("status"),
    )


def latest_variable(lines: DataFrame, captures: DataFrame, name: str) -> DataFrame:
    """``instance_id`` and the variable ``name`` as the latest successful capture with a value has it.

    Only this variable's lines are read, not whole snapshots.
    """
    per_capture = lines.where((F.col("dump") == "variables") & (F.col("name") == name)).groupBy("capture_id").agg(
        F.max_by("value", "line_no").alias(name))
    return captures.where("error is null").join(per_capture, "capture_id").where(F.col(name).isNotNull()).groupBy(
        "instance_id").agg(F.max_by(name, F.struct("captured_at", "capture_id")).alias(name))


def setting(dump: str, name: str) -> Column:
    """The text value of one setting from a snapshot (null when absent)."""
    return F.try_element_at(F.col(dump), F.lit(name))


def whole_setting(dump: str, name: str) -> Column:
    return setting(dump, name).try_cast("bigint")


def _gap_seconds(now: Column, before: Column) -> Column:
    return (F.unix_micros(now) - F.unix_micros(before)) / F.lit(1_000_000.0)


def counter_rates(snapshot: DataFrame, counters=("Threads_created",)) -> DataFrame:
    """Per-second change of status counters between consecutive captures.

    Null for an instance's first snapshot, a missing or non-whole value or
    uptime, a restart (uptime did not grow by the gap within 60 s) or a fall.
    """
    narrow = snapshot.select(
        "capture_id", "instance_id", "captured_at",
        whole_setting("status", "Uptime").alias("uptime"),
        F.array(*[
            F.struct(F.lit(c).alias("counter"), whole_setting("status", c).alias("value"))
            for c in counters
        ]).alias("readings"),
    )
    w = Window.partitionBy("instance_id").orderBy("captured_at", "capture_id")
    paired = narrow.select(
        "*",
        F.lag("captured_at").over(w).alias("prev_at"),
        F.lag("uptime").over(w).alias("prev_uptime"),
        F.lag("readings").over(w).alias("prev_readings"),
    )
    gap = _gap_seconds(F.col("captured_at"), F.col("prev_at"))
    continuous = F.col("uptime") >= F.col("prev_uptime") + gap - F.lit(60.0)
    exploded = paired.select(
        "capture_id", "instance_id", "captured_at", "prev_at", "prev_readings",
        continuous.alias("continuous"), gap.alias("gap"),
        F.posexplode("readings").alias("pos", "reading"),
    )
    prev_value = F.col("prev_readings")[F.col("pos")]["value"]
    value = F.col("reading.value")
    rate = F.when(
        F.col("continuous") & (value >= prev_value) & (F.col("gap") > 0),
        (value - prev_value) / F.col("gap"),
    )
    return exploded.select(
        "capture_id", "instance_id", "captured_at",
        F.col("reading.counter").alias("counter"), value.alias("value"), rate.alias("rate"),
    )


def restart_detection(snapshot: DataFrame) -> DataFrame:
    """Restarts inferred where uptime fell short of the previous uptime plus the gap."""
    narrow = snapshot.select(
        "instance_id", "captured_at", whole_setting("status", "Uptime").alias("uptime")
    ).where(F.col("uptime").isNotNull())
    w = Window.partitionBy("instance_id").orderBy("captured_at")
    paired = narrow.select(
        "*", F.lag("captured_at").over(w).alias("previous_at"), F.lag("uptime").over(w).alias("prev")
    )
    gap = _gap_seconds(F.col("captured_at"), F.col("previous_at"))
    return paired.where(F.col("uptime") < F.col("prev") + gap - F.lit(60.0)).select(
        "instance_id", "captured_at", "previous_at",
        F.col("uptime").alias("uptime_seconds"),
        F.timestamp_micros(F.unix_micros("captured_at") - F.col("uptime") * F.lit(1_000_000)).alias(
            "restarted_at"
        ),
    )


def consecutive_pairs(events: DataFrame, key: str = "capture_id") -> DataFrame:
    """Each capture with its instance's previous capture (narrow window)."""
    w = Window.partitionBy("instance_id").orderBy("captured_at", key)
    return events.select(
        "instance_id", key, "captured_at",
        F.lag(key).over(w).alias(f"previous_{key}"),
        F.lag("captured_at").over(w).alias("previous_at"),
    )


def config_drift(snapshot: DataFrame) -> DataFrame:
    """Variables whose value changed since the instance's previous snapshot.

    Both snapshots' entries are exploded and meet in a full outer join on
    (capture, name); a name present on one side only counts as a change.
    """
    pairs = consecutive_pairs(snapshot.select("capture_id", "instance_id", "captured_at")).where(
        F.col("previous_capture_id").isNotNull()
    )
    entries = snapshot.select("capture_id", F.explode("variables").alias("name", "value"))
    current = entries.join(pairs.select("capture_id", "instance_id", "captured_at"), "capture_id").select(
        "instance_id", "captured_at", "name", "value", F.lit(True).alias("now")
    )
    previous = entries.join(
        pairs.select(F.col("previous_capture_id").alias("capture_id"), "instance_id", "captured_at"),
        "capture_id",
    ).select("instance_id", "captured_at", "name", F.col("value").alias("previous_value"),
             F.lit(True).alias("before"))
    both = current.join(previous, ["instance_id", "captured_at", "name"], "full_outer")
    changed = (
        F.col("now").isNull() | F.col("before").isNull()
        | ~F.col("value").eqNullSafe(F.col("previous_value"))
    )
    return both.where(changed).select("instance_id", "captured_at", "name", "previous_value", "value")


def setting_line_anomalies(lines: DataFrame) -> DataFrame:
    """Dump lines a snapshot cannot use as they stand, with the first reason."""
    w = Window.partitionBy("capture_id", "dump", "name")
    last_line = F.max("line_no").over(w)
    reason = (
        F.when(F.col("name") == F.lit(HEADER_NAME), "header")
        .when(F.col("name").isNull(), "null_name")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("line_no") < last_line, "superseded")
    )
    return lines.select("capture_id", "dump", "line_no", "name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def dump_presence(lines: DataFrame) -> DataFrame:
    """Per capture, whether it has a variables and a status dump with a real line."""
    return _usable_lines(lines).groupBy("capture_id").agg(
        F.max(F.col("dump") == "variables").alias("has_variables"),
        F.max(F.col("dump") == "status").alias("has_status"),
    )


# Reference SQL (DuckDB) for the snapshot history analyses; tests compare them
# with the plans.  ``_LATEST`` is the value on the highest line of each name.
_LATEST = """
    SELECT l.capture_id, r.instance_id, r.captured_at, dump, name, arg_max_null(value, line_no) AS value
    FROM setting_lines l JOIN capture_runs r ON r.capture_id = l.capture_id AND r.error IS NULL
    WHERE name IS NOT NULL AND name <> 'Variable_name' GROUP BY ALL
"""
# A whole number, surrounding blanks allowed (as Spark's cast reads it).
_WHOLE = "CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END"

SETTING_LINE_ANOMALIES_SQL = """
SELECT capture_id, dump, line_no, name,
       CASE WHEN name = 'Variable_name' THEN 'header'
            WHEN name IS NULL THEN 'null_name'
            WHEN value IS NULL THEN 'null_value'
            WHEN line_no < max(line_no) OVER (PARTITION BY capture_id, dump, name) THEN 'superseded' END AS reason
FROM setting_lines
QUALIFY reason IS NOT NULL
"""

RESTART_DETECTION_SQL = f"""
WITH u AS (
    SELECT instance_id, captured_at, {_WHOLE} AS uptime FROM ({_LATEST})
    WHERE dump = 'status' AND name = 'Uptime'
),
p AS (
    SELECT instance_id, captured_at, uptime,
           lag(captured_at) OVER (PARTITION BY instance_id ORDER BY captured_at) AS previous_at,
           lag(uptime) OVER (PARTITION BY instance_id ORDER BY captured_at) AS prev
    FROM u WHERE uptime IS NOT NULL
)
SELECT instance_id, captured_at, previous_at, uptime AS uptime_seconds,
       make_timestamptz(epoch_us(captured_at) - uptime * 1000000) AS restarted_at
FROM p
WHERE uptime < prev + (epoch_us(captured_at) - epoch_us(previous_at)) / 1e6 - 60
"""

CONFIG_DRIFT_SQL = f"""
WITH s AS (
    SELECT capture_id, instance_id, captured_at,
           lag(capture_id) OVER (PARTITION BY instance_id ORDER BY captured_at, capture_id) AS prev_id
    FROM capture_runs WHERE error IS NULL
),
v AS (SELECT capture_id, name, value FROM ({_LATEST}) WHERE dump = 'variables'),
cur AS (SELECT s.instance_id, s.captured_at, v.name, v.value FROM s JOIN v USING (capture_id)
        WHERE s.prev_id IS NOT NULL),
prev AS (SELECT s.instance_id, s.captured_at, v.name, v.value FROM s JOIN v ON v.capture_id = s.prev_id)
SELECT coalesce(cur.instance_id, prev.instance_id) AS instance_id,
       coalesce(cur.captured_at, prev.captured_at) AS captured_at, coalesce(cur.name, prev.name) AS name,
       prev.value AS previous_value, cur.value AS value
FROM cur FULL OUTER JOIN prev
  ON cur.instance_id = prev.instance_id AND cur.captured_at = prev.captured_at AND cur.name = prev.name
WHERE cur.name IS NULL OR prev.name IS NULL OR cur.value IS DISTINCT FROM prev.value
"""

COUNTER_RATES_SQL = f"""
WITH s AS (
    SELECT r.capture_id, r.instance_id, r.captured_at,
           max(CASE WHEN l.name = 'Uptime' THEN {_WHOLE.replace('value', 'l.value')} END) AS uptime,
           max(CASE WHEN l.name = 'Threads_created' THEN {_WHOLE.replace('value', 'l.value')} END) AS v
    FROM capture_runs r LEFT JOIN ({_LATEST}) l ON l.capture_id = r.capture_id AND l.dump = 'status'
    WHERE r.error IS NULL GROUP BY ALL
),
p AS (
    SELECT *, lag(captured_at) OVER w AS prev_at, lag(uptime) OVER w AS prev_uptime, lag(v) OVER w AS prev_v
    FROM s WINDOW w AS (PARTITION BY instance_id ORDER BY captured_at, capture_id)
)
SELECT capture_id, instance_id, captured_at, 'Threads_created' AS counter, v AS value,
       CASE WHEN uptime >= prev_uptime + (epoch_us(captured_at) - epoch_us(prev_at)) / 1e6 - 60
             AND v >= prev_v AND epoch_us(captured_at) > epoch_us(prev_at)
            THEN (v - prev_v) / ((epoch_us(captured_at) - epoch_us(prev_at)) / 1e6) END AS rate
FROM p
"""

SETTINGS_SNAPSHOT_SQL = """
WITH l AS (
    SELECT capture_id, dump, name, arg_max_null(value, line_no) AS value FROM setting_lines
    WHERE name IS NOT NULL AND name <> 'Variable_name' GROUP BY ALL
),
m AS (
    SELECT capture_id,
           map_from_entries(list({'k': name, 'v': value}) FILTER (WHERE dump = 'variables')) AS variables,
           map_from_entries(list({'k': name, 'v': value}) FILTER (WHERE dump = 'status')) AS status
    FROM l GROUP BY ALL
)
SELECT r.capture_id, r.instance_id, r.captured_at, coalesce(m.variables, MAP {}) AS variables,
       coalesce(m.status, MAP {}) AS status
FROM capture_runs r LEFT JOIN m USING (capture_id) WHERE r.error IS NULL
"""


def config_outliers(snapshot: DataFrame, min_instances: int = 3, min_share: float = 0.5) -> DataFrame:
    """Configuration values that differ from what most same-version servers use.

    Each instance's latest successful snapshot is compared, per variable, with
    the other instances reporting the same ``version``.  The fleet value is the
    value used by the most of them (ties to the smaller value); it counts only
    when at least ``min_instances`` instances report the variable and more than
    ``min_share`` of them use that value, so settings that naturally differ per
    server (paths, ids, ports) have no fleet value and never show up.  One row
    per instance and differing variable, with the fleet value and its share.
    """
    latest = snapshot.groupBy("instance_id").agg(
        F.max_by(F.struct("captured_at", "variables"), "captured_at").alias("s")
    )
    entries = latest.select(
        "instance_id", F.col("s.captured_at").alias("captured_at"),
        F.try_element_at("s.variables", F.lit("version")).alias("version"),
        F.explode("s.variables").alias("name", "value"),
    ).where(F.col("version").isNotNull())
    counts = entries.groupBy("version", "name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_name = counts.groupBy("version", "name").agg(F.sum("n").alias("instances"))
    ranked = counts.withColumn(
        "r", F.row_number().over(Window.partitionBy("version", "name").orderBy(F.col("n").desc(),
                                                                                F.col("value").asc_nulls_last()))
    ).where(F.col("r") == 1).select("version", "name", F.col("value").alias("fleet_value"), F.col("n").alias("uses"))
    modes = ranked.join(per_name, ["version", "name"]).where(
        (F.col("instances") >= min_instances) & (F.col("uses") > F.col("instances") * F.lit(min_share))
    )
    return entries.join(modes, ["version", "name"]).where(~F.col("value").eqNullSafe(F.col("fleet_value"))).select(
        "instance_id", "captured_at", "version", "name", "value", "fleet_value",
        (F.col("uses") / F.col("instances")).alias("fleet_share"), "instances",
    )


def config_outlier_grade(snapshot: DataFrame, min_thirds: int = 2) -> DataFrame:
    """How many variables of each snapshot differ from the norm of its server version.

    A norm is the value that at least ``min_thirds`` thirds of the instances with exactly that version
    have in their latest snapshot. One row per snapshot, with severity 1 if any variable differs; a
    version that no latest snapshot has gives an error instead.
    """
    version = F.try_element_at("variables", F.lit("version")).alias("version")
    rows = snapshot.select("capture_id", "instance_id", "captured_at", "variables", version)
    latest = rows.groupBy("instance_id").agg(
        F.max_by(F.struct("version", "variables"), "captured_at").alias("s")).select("s.*").where("version is not null")
    fleet = latest.groupBy("version").agg(F.count("*").alias("instances"))
    norms = (latest.select("version", F.explode("variables").alias("name", "value")).where("value is not null")
             .groupBy("version", "name", "value").count().join(fleet, "version")
             .where(F.col("count") * 3 >= F.col("instances") * min_thirds)
             .select("version", "name", F.col("value").alias("norm")))
    differ = (rows.select("capture_id", "version", F.explode("variables").alias("name", "value"))
              .join(norms, ["version", "name"]).where(F.col("value") != F.col("norm"))
              .groupBy("capture_id").agg(F.count("*").alias("found")))
    graded = rows.drop("variables").join(fleet, "version", "left").join(differ, "capture_id", "left")
    known = F.col("instances").isNotNull()
    outliers = F.when(known, F.coalesce("found", F.lit(0)))
    return graded.select(
        "capture_id", "instance_id", "captured_at", outliers.cast("bigint").alias("outliers"),
        (outliers > 0).cast("int").alias("severity"),
        F.when(~known, F.lit("no latest capture has this server version")).alias("error"))


CONFIG_OUTLIERS_SQL = """
WITH l AS (
    SELECT capture_id, name, arg_max_null(value, line_no) AS value FROM setting_lines
    WHERE dump = 'variables' AND name IS NOT NULL AND name <> 'Variable_name' GROUP BY ALL
),
latest AS (
    SELECT instance_id, arg_max(capture_id, captured_at) AS capture_id, max(captured_at) AS captured_at
    FROM capture_runs WHERE error IS NULL GROUP BY ALL
),
e AS (
    SELECT t.instance_id, t.captured_at, v.value AS version, l.name, l.value
    FROM latest t JOIN l USING (capture_id) JOIN l v ON v.capture_id = t.capture_id AND v.name = 'version'
    WHERE v.value IS NOT NULL
),
c AS (SELECT version, name, value, count(*) AS n FROM e GROUP BY ALL),
m AS (
    SELECT version, name, value AS fleet_value, n AS uses, sum(n) OVER (PARTITION BY version, name) AS instances
    FROM c QUALIFY row_number() OVER (PARTITION BY version, name ORDER BY n DESC, value ASC NULLS LAST) = 1
)
SELECT e.instance_id, e.captured_at, e.version, e.name, e.value, m.fleet_value, m.uses / m.instances AS fleet_share,
       m.instances
FROM e JOIN m USING (version, name)
WHERE m.instances >= 3 AND m.uses > m.instances * 0.5 AND e.value IS DISTINCT FROM m.fleet_value
"""
