"""Byte-level BPE with the tiktoken library and a local file of ranks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are encoded in stretches of about this many characters.
STRETCH = 100_000
# The library's expression engine fails on very long runs of white space, so these are cut out.
LONG_BLANK = re.compile(r"\s{1000,}")
CUT = re.compile(r"(?<=\S)(?=[ \n])")
BLANK_BEFORE_SPACE = re.compile(r"\s ")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a text where no token can cross: between a character and the blank after it."""
    at = 0
    while len(text) - at > size:
        m = CUT.search(text, at + size)
        if not m:
            break
        yield text[at:m.start()]
        at = m.start()
    yield text[at:]


def encode(text: str, path: str) -> list[int]:
    """Token ids of a text, the same as the library gives for the whole text at once."""
    encoding = load_encoding(path)
    if len(text) <= 1000:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        # The last blank before a word belongs to the word's token or stands alone.
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in stretches(text[at:run.start()]):
            ids += encoding.encode_ordinary(part)
        ids += load_encoding(path, r"[\s\S]+").encode_ordinary(text[run.start():end])
        at = end
    for part in stretches(text[at:]):
        ids += encoding.encode_ordinary(part)
    return ids


def encode_texts(docs: DataFrame, path: str, text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row; null and empty texts have no ids, equal texts equal ones.

    ``path`` names the file of ranks, which every executor must be able to open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.array(encode(text or "", path), dtype=np.int32) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", F.col(text_column)).mapInArrow(run, "doc_id long, ids array<int>")


def decode_lists(lists: pa.Array, encoding: tiktoken.Encoding) -> pa.Array:
    """The bytes that each list of ids stands for; only one list at a time is held as Python numbers."""
    return pa.array([encoding.decode_bytes(ids.as_py() or []) for ids in lists], pa.binary())


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """Add the column ``data``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``.

    Bytes are returned as they are: ids cut from a longer text may begin or end within a character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_lists(batch.column(1), encoding)],
                                             names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
