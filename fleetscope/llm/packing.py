"""Packing of tokenised documents into training windows by multiway differencing.

Documents are cut at the window length, and what remains of them is dealt into windows by the
Karmarkar-Karp method: partial partitions with opposing imbalances are merged, largest imbalance
first, until one near-equal partition is left. If a window exceeds the capacity, the number of
windows rises. The room that this leaves is then filled by cutting up the emptiest windows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.byte_bpe import BLANK_BEFORE_SPACE, RANKS, encode

END_ID = 1
SPECIAL = {"<|endoftext|>": 50256}
GROUP_TOKENS = 1 << 17
CACHED_WORDS = 300_000
ID_BYTES = 4


class WordIds(dict):
    """Ids of words that follow a blank, as little-endian 32-bit numbers, kept between texts.

    No token reaches over the blank before a word, so a text's ids are those of its words in a row.
    When the store is full it starts anew; frequent words are back at once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.path = path

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def ids(self, text: str) -> bytes:
        for mark, mark_id in SPECIAL.items():
            if mark in text:
                return np.array([mark_id], "<u4").tobytes().join(map(self.ids, text.split(mark)))
        return np.array(encode(text, self.path), "<u4").tobytes()

    def document(self, text: str) -> bytes:
        """The document's ids and the end mark."""
        end = np.array([END_ID], "<u4").tobytes()
        if BLANK_BEFORE_SPACE.search(text):
            return self.ids(text) + end
        first, *words = text.split(" ")
        return b"".join([self.ids(first), *map(self.__getitem__, words), end])


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` lists of indices with near-equal sums of ``lengths``."""
    heap = []
    for k, length in enumerate(lengths):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = length
        heap.append((-length, k, sums, [(k,)] + [()] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums.min()
        merged = [(in_a[i], in_b[windows - 1 - i]) if in_a[i] and in_b[windows - 1 - i]
                  else in_a[i] or in_b[windows - 1 - i] for i in order.tolist()]
        heapq.heappush(heap, (-int(sums[0]), k, sums, merged))
    return [_flat(tree) for tree in heap[0][3]] if heap else [[] for _ in range(windows)]


def _flat(tree) -> list[int]:
    found, todo = [], [tree]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo.extend(reversed(x))
        else:
            found.append(x)
    return found


def pack_group(pieces: list[tuple], capacity: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows made of ``pieces`` (tuples that end in start and ids), and the pieces left over."""
    lengths = [len(p[-1]) // ID_BYTES for p in pieces]
    count = -(-sum(lengths) // capacity)
    while True:
        dealt = balanced_windows(lengths, count)
        if all(sum(lengths[k] for k in window) <= capacity for window in dealt):
            break
        count += 1
    windows = sorted(([pieces[k] for k in window] for window in dealt), key=_tokens, reverse=True)
    # The emptiest windows are cut up to fill the others.
    full = []
    spare = windows.pop() if windows else []
    while windows:
        window = windows.pop(0)
        room = capacity - _tokens(window)
        while room and (spare or windows):
            if not spare:
                spare = windows.pop()
            *document, start, ids = spare.pop()
            window.append((*document, start, ids[:room * ID_BYTES]))
            if len(ids) > room * ID_BYTES:
                spare.append((*document, start + room, ids[room * ID_BYTES:]))
            room = capacity - _tokens(window)
        if room:
            spare = window
        else:
            full.append(window)
    if _tokens(spare) == capacity:
        return [*full, spare], []
    return full, spare


def _tokens(window: list[tuple]) -> int:
    return sum(len(p[-1]) for p in window) // ID_BYTES


def _last_windows(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut the last pieces of a task into windows whose lengths are powers of two: they need no padding."""
    pieces = pieces[::-1]
    while left := _tokens(pieces):
        room, window = 1 << (left.bit_length() - 1), []
        while room:
            *document, start, ids = pieces.pop()
            window.append((*document, start, ids[:room * ID_BYTES]))
            if len(ids) > room * ID_BYTES:
                pieces.append((*document, start + room, ids[room * ID_BYTES:]))
            room -= len(window[-1][-1]) // ID_BYTES
        yield window


def pack_documents(docs: DataFrame, folder: str, capacity: int = 2048, text_column: str = "text") -> DataFrame:
    """Tokenise every document and pack the ids into windows of ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's tokens before
    the piece), ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the window. A document ends in the id 1, so null and empty texts have that
    one token; repeated rows are packed one by one. ``folder`` holds the vocabulary and must be
    readable on every executor.

    Each task packs the documents it reads, group after group, and carries what does not fill a
    window over to the next group, so nothing is shuffled and memory holds one group. All windows
    are full but for at most a few at the end of each task, whose lengths are powers of two.
    """
    path = os.path.join(folder, RANKS)
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        number = TaskContext.get().partitionId() << 40

        def rows(windows) -> pa.RecordBatch:
            nonlocal number
            out = []
            for window in windows:
                offset = 0
                for doc, total, start, ids in window:
                    length = len(ids) // ID_BYTES
                    out.append((doc, start, length, ids, total, number, offset))
                    offset += length
                number += 1
            types = [pa.binary() if c == "ids" else pa.int64() for c in columns]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], names=columns) if out else None

        group, waiting, size = [], 0, capacity * ID_BYTES
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.document(text or "")
                total = len(ids) // ID_BYTES
                cut = len(ids) // size * size
                whole = [[(doc, total, at // ID_BYTES, ids[at:at + size])] for at in range(0, cut, size)]
                if whole:
                    yield rows(whole)
                if cut < len(ids):
                    group.append((doc, total, cut // ID_BYTES, ids[cut:]))
                    waiting += total - cut // ID_BYTES
                if waiting >= GROUP_TOKENS:
                    full, group = pack_group(group, capacity)
                    waiting = _tokens(group)
                    yield rows(full)
        full, rest = pack_group(group, capacity)
        last = rows([*full, *_last_windows(rest)])
        if last:
            yield last

    return docs.select("doc_id", F.col(text_column)).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
