"""Declared schemas of the captured telemetry tables and a loader for them.

Every table is read with an explicit schema, never inferred, so a file written
with an extra or re-typed column fails loudly instead of changing results.
Timestamps are instants (UTC); all day boundaries in the library are UTC days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, T = StringType(), LongType(), IntegerType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "db_instances": _schema(
        ("instance_id", S), ("client", S), ("host_id", S), ("port", I), ("version", S), ("env", S)
    ),
    "capture_runs": _schema(
        ("capture_id", L), ("instance_id", S), ("captured_at", T), ("received_at", T),
        ("collector_session_id", L), ("error", S),
    ),
    "setting_lines": _schema(
        ("capture_id", L), ("dump", S), ("line_no", I), ("name", S), ("value", S)
    ),
    "table_catalog": _schema(
        ("capture_id", L), ("table_schema", S), ("table_name", S), ("table_type", S),
        ("engine", S), ("table_rows", L), ("data_length", L), ("index_length", L),
    ),
    "engine_status": _schema(("capture_id", L), ("status_text", S)),
    "session_snapshots": _schema(
        ("capture_id", L), ("id", L), ("user", S), ("host", S), ("db", S), ("command", S),
        ("time", L), ("state", S), ("info", S),
    ),
    "open_transactions": _schema(
        ("capture_id", L), ("trx_id", S), ("trx_state", S), ("trx_started", T),
        ("trx_mysql_thread_id", L), ("trx_query", S),
    ),
    "lock_wait_edges": _schema(
        ("capture_id", L), ("requesting_trx_id", S), ("blocking_trx_id", S)
    ),
    "perf_threads": _schema(
        ("capture_id", L), ("thread_id", L), ("processlist_id", L), ("processlist_time", L)
    ),
    "perf_statements": _schema(
        ("capture_id", L), ("thread_id", L), ("sql_text", S), ("message_text", S)
    ),
    "slow_queries": _schema(
        ("instance_id", S), ("start_time", T), ("ingested_at", T), ("user_host", S),
        ("query_time_us", L), ("lock_time_us", L), ("rows_sent", L), ("rows_examined", L),
        ("db", S), ("thread_id", L), ("server_id", L), ("sql_text", S),
    ),
    "host_outputs": _schema(("host_id", S), ("captured_at", T), ("command", S), ("output", S)),
    "host_io_outputs": _schema(("host_id", S), ("captured_at", T), ("command", S), ("output", S)),
}

# Child tables of a capture run, keyed by capture_id.
CAPTURE_CHILD_TABLES = (
    "setting_lines",
    "table_catalog",
    "engine_status",
    "session_snapshots",
    "open_transactions",
    "lock_wait_edges",
    "perf_threads",
    "perf_statements",
)

# The key of each table, which later joins rely on being unique. A stream may deliver a row again;
# rows that agree on the key are then copies.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "setting_lines": ("capture_id", "dump", "line_no"),
    "table_catalog": ("capture_id", "table_schema", "table_name"),
    "engine_status": ("capture_id",),
    "session_snapshots": ("capture_id", "id"),
    "open_transactions": ("capture_id", "trx_id"),
    "perf_threads": ("capture_id", "thread_id"),
    "perf_statements": ("capture_id", "thread_id"),
    "host_outputs": ("host_id", "captured_at", "command"),
    "host_io_outputs": ("host_id", "captured_at", "command"),
    "capture_runs": ("capture_id",),
    "db_instances": ("instance_id",),
}


# Parquet bytes that a stream takes at once.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one telemetry table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, name: str, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of one telemetry table as a stream, oldest first.

    Batches are bounded by size, so many small files cost few batches, unless their number is given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(landing)


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its folder is missing or still empty; other failures are raised."""
    try:
        return read()
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Telemetry:
    """Lazy accessor for the telemetry tables of one data folder.

    Only ``slow_queries`` holds redelivered copies, and its analyses remove them; the keys of all
    other tables are unique, so these are read as they are.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)
