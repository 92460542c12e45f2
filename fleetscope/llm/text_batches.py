"""Arrow batches of texts between Spark and the Python functions that work on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# UTF-8 continuation bytes; a text has as many code points as bytes outside this set.
CONTINUATION = bytes(range(0x80, 0xC0))


def code_points(data: bytes) -> int:
    return len(data.translate(None, CONTINUATION))


def map_texts(docs: DataFrame, rows: Callable[[list, list], list[tuple]], schema: str,
              id_column: str = "doc_id", text_column: str = "text", at_once: int | None = None) -> DataFrame:
    """Apply ``rows(ids, texts)`` to every batch of documents.

    Texts arrive as UTF-8 bytes, a null text as b''. ``rows`` returns tuples in the order of
    ``schema``. Only the two named columns are read, so other columns never matter. ``at_once``
    limits the documents of a call, for functions that return many rows for each.
    """
    target = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(target)
        for batch in (b.slice(k, at_once) for b in batches for k in range(0, b.num_rows, at_once or b.num_rows or 1)):
            out = rows(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            columns = list(zip(*out)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("id"), text.alias("text")).mapInArrow(run, target)
