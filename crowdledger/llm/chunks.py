"""Texts in chunks that exchange hash counts with the whole corpus.

A chunk holds a megabyte or two of texts, dealt by a hash of the row. It asks about each of
its distinct hashes once, packed by hash range, and each range answers every chunk. So a
hash that very many texts hold costs a range no more than one row's share per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import text_slices

CHUNK_BYTES = 1_500_000


def deal(docs: DataFrame, text: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with the text as _text and a chunk number as _chunk, and the texts' total bytes."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    hashed = [F.col(f"`{c}`") for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()]
    names = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(*names, F.col(text).alias("_text"), F.pmod(F.xxhash64(*hashed), F.lit(size // chunk_bytes + 1)).alias("_chunk")), size


def range_bits(hashes: int, most: int = 1_000_000) -> int:
    """Leading bits that divide about ``hashes`` hashes into ranges of at most ``most``."""
    return int(hashes // most).bit_length()


def _text_column(table: pa.Table) -> pa.Array:
    column = table["_text"].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def chunk_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a chunk's texts."""
    _, _, data, offsets = next(text_slices(_text_column(table), limit=1 << 62))
    return data, offsets


def chunk_parts(table: pa.Table, part_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a chunk's texts, in parts of about ``part_bytes``."""
    for _, _, data, offsets in text_slices(_text_column(table), limit=part_bytes):
        yield data, offsets


def ranges_of(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(range, begin, end) for every range with any of the sorted ``keys``."""
    ranges = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), dtype=np.uint64)
    found, begin = np.unique(ranges, return_index=True)
    return list(zip(found.tolist(), begin.tolist(), [*begin[1:].tolist(), len(keys)]))
