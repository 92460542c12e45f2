"""Near-duplicate documents by SimHash fingerprints and an exact tiled comparison.

Distinct fingerprints are dealt into tiles of like ones: a tile is a box in the space of the
population counts of a fingerprint's four quarters. Two fingerprints within the radius differ by
no more than the radius in the sum of these counts, so pairs of tiles whose boxes lie further
apart are skipped. All others are compared in full, pair by pair of tiles, with exclusive-or and
bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.text_batches import map_texts
from fleetscope.session import ensure_checkpoint_dir

QUARTER_BITS = 16
# The number of tiles stays at about 32 while they hold fewer than the largest size, so each
# fingerprint is sent to a bounded number of tasks and a tile never exceeds 2 MB.
TILES = 32
LARGEST_TILE = 1 << 18
ROWS_AT_ONCE = 256
COLUMNS_AT_ONCE = 1 << 14


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text as a signed number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, lambda ids, texts: [(i, fingerprint(t, shingle_words)) for i, t in zip(ids, texts)],
                     f"doc_id {id_type}, fingerprint long", text_column=text_column)


def _quarter_counts(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.ascontiguousarray(values, dtype="<i8").view("<u2").reshape(-1, 4)).astype(np.int64)


def _boxes(counts: np.ndarray, weights: np.ndarray, most: int) -> list[np.ndarray]:
    """Split the rows of ``counts`` at medians until a group weighs at most ``most`` or is one row."""
    groups, todo = [], [np.arange(len(counts))]
    while todo:
        rows = todo.pop()
        spread = np.ptp(counts[rows], axis=0)
        if len(rows) == 1 or weights[rows].sum() <= most:
            groups.append(rows)
            continue
        side = counts[rows, spread.argmax()]
        order = np.argsort(side, kind="stable")
        total = np.cumsum(weights[rows][order])
        cut = np.searchsorted(total, total[-1] / 2)
        edge = side[order][cut]
        low = side < edge if (side < edge).any() else side <= edge
        todo += [rows[low], rows[~low]]
    return groups


class _Tiles:
    """Which tile a fingerprint belongs to, and which pairs of tiles are compared."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, radius: int, size: int):
        self.tile_of = np.full(17 ** 4, -1)
        self.parts = np.ones(17 ** 4, dtype=np.int64)
        low, high = [], []
        for rows in _boxes(counts, weights, size):
            keys, parts = self.key(counts[rows]), -(-int(weights[rows].sum()) // size)
            self.tile_of[keys], self.parts[keys] = len(low), parts
            low += [counts[rows].min(axis=0)] * parts
            high += [counts[rows].max(axis=0)] * parts
        low, high = np.array(low), np.array(high)
        first, second = [], []
        for tile in range(len(low)):
            gaps = np.maximum(np.maximum(low[tile:] - high[tile], low[tile] - high[tile:]), 0).sum(axis=1)
            near = tile + np.flatnonzero(gaps <= radius)
            first.append(np.full(len(near), tile))
            second.append(near)
        first, second = np.concatenate(first), np.concatenate(second)
        pair = np.arange(len(first))
        other = first != second
        tiles = np.concatenate([first, second[other]])
        order = np.argsort(tiles, kind="stable")
        self.pairs = np.concatenate([pair, pair[other]])[order]
        self.second = np.concatenate([np.zeros(len(first), bool), np.ones(int(other.sum()), bool)])[order]
        self.begins = np.searchsorted(tiles[order], np.arange(len(low) + 1))

    @staticmethod
    def key(counts: np.ndarray) -> np.ndarray:
        return counts @ np.array([17 ** 3, 17 ** 2, 17, 1])

    def deal(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pair, second side?, fingerprint) for every pair of tiles that a fingerprint takes part in."""
        key = self.key(_quarter_counts(values))
        mixed = (values.view("<u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        tile = self.tile_of[key] + (mixed % self.parts[key].astype("<u8")).astype(np.int64)
        times = self.begins[tile + 1] - self.begins[tile]
        starts = np.repeat(self.begins[tile] - np.cumsum(times) + times, times)
        at = starts + np.arange(times.sum())
        return self.pairs[at], self.second[at], np.repeat(values, times)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[k]`` and ``b[k]`` for all k; a group is known by its smallest member."""
    while True:
        x, y = parent[a], parent[b]
        differ = x != y
        if not differ.any():
            return parent
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def tile_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` in one tile, or between two tiles.

    Of all close pairs, as many are returned as hold the same groups together, so a tile of near
    copies gives no more links than it has members.
    """
    def by_ones(values: np.ndarray) -> np.ndarray:
        return values[np.argsort(np.bitwise_count(values.view("<u8")), kind="stable")]

    a = by_ones(a)
    nodes, shift = (a, 0) if b is None else (np.concatenate([a, by_ones(b)]), len(a))
    other = nodes[shift:].view("<u8")
    ones = np.bitwise_count(nodes.view("<u8")).astype(np.int64)
    parent = np.arange(len(nodes))
    for at in range(0, len(a), ROWS_AT_ONCE):
        block = a[at:at + ROWS_AT_ONCE].view("<u8")[:, None]
        # Only values with a like number of ones can be near.
        begin = np.searchsorted(ones[shift:], ones[at] - radius)
        end = np.searchsorted(ones[shift:], ones[at + len(block) - 1] + radius, side="right")
        for left in range(begin, end, COLUMNS_AT_ONCE):
            right = min(left + COLUMNS_AT_ONCE, end)
            x, y = np.nonzero(np.bitwise_count(block ^ other[None, left:right]) <= radius)
            parent = _join(parent, x + at, y + left + shift)
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[linked], nodes[parent[linked]]


def close_fingerprints(distinct: DataFrame, radius: int, tile_size: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits."""
    quarter = [F.bit_count(F.expr(f"shiftrightunsigned(fingerprint, {QUARTER_BITS * k}) & 65535")).alias(f"q{k}")
               for k in range(4)]
    # At most 17^4 rows, one for each combination of four counts from 0 to 16.
    sizes = distinct.select(*quarter).groupBy("q0", "q1", "q2", "q3").count().collect()
    links = "a long, b long"
    if not sizes:
        return distinct.sparkSession.createDataFrame([], links)
    table = np.array([tuple(row) for row in sizes], dtype=np.int64)
    size = tile_size or min(LARGEST_TILE, max(1024, -(-int(table[:, 4].sum()) // TILES)))
    tiles = _Tiles(table[:, :4], table[:, 4], radius, size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2000):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in tiles.deal(values[at:at + 2000])],
                                                 names=["pair", "second", "fingerprint"])

    def compare(group: pa.Table) -> pa.Table:
        values = group.column("fingerprint").to_numpy()
        second = group.column("second").to_numpy()
        b = values[second]
        found = tile_links(values[~second], b if len(b) else None, radius)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["a", "b"])

    dealt = distinct.select("fingerprint").mapInArrow(deal, "pair long, second boolean, fingerprint long")
    return dealt.groupBy("pair").applyInArrow(compare, links)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Null and empty texts have fingerprint zero and are linked like any other; repeated rows share
    a component. A group of equal fingerprints is compared as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, text_column).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_fingerprints(distinct, radius))
    placed = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
