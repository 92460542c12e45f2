"""Locality-sensitive digests of texts from the quartiles of their byte-triplet counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
# Offsets of the second and third byte of the triplets that begin at each byte.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
LENGTH_STEPS = 8
# Texts without anything in common differ by 1.25 a bucket on average.
MOST_DIFFERENCE = 1.25 * BUCKETS


def digest(data: bytes) -> str:
    """Length byte and two bits per bucket, as lowercase hex digits.

    A bucket's code tells in which quarter of all bucket counts its own lies. The length is kept
    on a logarithmic scale.
    """
    x = np.frombuffer(data, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for k, (j, i) in enumerate(TRIPLETS):
        if len(x) > i:
            n = len(x) - i
            mixed = (x[:n] * np.uint32(0x9E3779B1) ^ x[j:j + n] * np.uint32(0x85EBCA77)
                     ^ x[i:] * np.uint32(0xC2B2AE3D)) + np.uint32(k * 0x27D4EB2F)
            counts += np.bincount((mixed * np.uint32(0x165667B1)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = min(255, round(LENGTH_STEPS * np.log2(len(data) + 1)))
    return f"{length:02x}{packed.astype(np.uint8).tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal digests, down to 0 for those that differ as much as unrelated texts or more."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    shifts = np.array([6, 4, 2, 0], dtype=np.uint8)
    codes = [(v[1:, None] >> shifts & 3).astype(np.int64) for v in (x, y)]
    apart = np.abs(codes[0] - codes[1]).sum() + abs(int(x[0]) - int(y[0])) / LENGTH_STEPS
    return max(0.0, 1 - float(apart) / MOST_DIFFERENCE)


def splice(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``other``, or all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def neighbour_digests(docs: DataFrame, text_column: str = "text", parts_per_task: int = 4) -> DataFrame:
    """Digests of every text and of the text spliced with its successor, with their likeness.

    The successor is the next row by ``doc_id`` (rows of equal ids by text; null ids first), and
    the first row succeeds the last. Null texts count as empty. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Rows are dealt into ranges of ids, and the first row of each range also goes to the end of the
    range before, so all successors are found in one shuffle and every task streams its ranges.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-1 << 63)).alias("rank"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / (tasks * parts_per_task) for k in range(1, tasks * parts_per_task)]
    ends = rows.agg(F.min("rank"), F.percentile_approx("rank", shares, 100 * len(shares))).first()
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    if ends[0] is None:
        return docs.sparkSession.createDataFrame([], schema)
    begins = sorted({ends[0], *ends[1]})
    count = len(begins)
    begin = F.array(*[F.lit(b) for b in begins])
    part = F.size(F.filter(begin, lambda b: b <= F.col("rank"))) - 1
    dealt = rows.withColumn("part", part).select("*", F.explode(F.when(
        F.col("rank") == F.get(begin, F.col("part")),
        F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("guest")),
                F.struct(F.pmod(F.col("part") - 1, F.lit(count)).alias("to"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("guest"))))).alias("seat"))
    sorted_rows = (dealt.select("seat.to", "seat.guest", "rank", "text", "doc_id").repartition(tasks, "to")
                   .sortWithinPartitions("to", "guest", "rank", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, names = None, [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            out = []
            for to, guest, text, doc in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                own = digest(data)
                if before and before[0] == to:
                    _, old, old_digest, old_doc = before
                    edited = splice(old, text).encode()
                    changed = digest(edited)
                    out.append((old_doc, len(old), hashlib.sha256(edited).hexdigest(), old_digest, changed,
                                likeness(old_digest, changed), likeness(old_digest, own)))
                # Only the first guest is a successor, and a guest has none here.
                before = None if guest else (to, text, own, doc)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    return sorted_rows.select("to", "guest", "text", "doc_id").mapInArrow(run, schema)
