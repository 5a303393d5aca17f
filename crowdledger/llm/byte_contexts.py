"""Texts as byte sequences with their recent contexts, and models that back off in them.

A text is its words, each followed by a space, and an end symbol. The bytes up to and
including a position, the newest lowest, are packed into one integer; its low bytes are the
shorter contexts. The first context of a text begins with the end symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import distinct, is_space, lower_ascii, text_slices, word_spans

# Bytes of context before the predicted one.
DEPTH = 4
END = 0x0A
# A task passes its counts on when it holds this many distinct contexts.
HELD = 4_000_000


def mask(length: int) -> int:
    return (1 << (8 * length)) - 1


def packed_contexts(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every position's packed context and byte, where each text's positions begin, and where each
    token's do: a text's words with their spaces, then its end symbol."""
    starts, ends, first = word_spans(data, offsets)
    last = first[1:] + np.arange(len(first) - 1)
    sizes = np.insert(ends - starts, first[1:], 0)
    stops = np.cumsum(sizes + 1) - 1
    stream = np.empty(int(stops[-1]) + 1, dtype=np.uint8)
    inner = np.ones(len(stream), dtype=bool)
    inner[stops] = False
    stream[inner] = data[~is_space(data)]
    stream[stops] = 0x20
    stream[stops[last]] = END
    bounds = np.concatenate([[0], stops[last] + 1])
    place = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = stream.astype(np.uint64)
    # Each step joins every position's bytes with as many older ones.
    held = 1
    while held < depth + 1:
        keys[held:] |= keys[:-held].copy() << np.uint64(8 * held)
        held *= 2
    keys &= np.uint64(mask(depth + 1))
    # At a text's start the end symbol comes first, and nothing before it.
    first = np.flatnonzero(place < depth)
    back = (8 * (place[first] + 1)).astype(np.uint64)
    keys[first] = (keys[first] & ((np.uint64(1) << back) - np.uint64(1))) | (np.uint64(END) << back)
    return keys, bounds, stops - sizes


def count_contexts(texts: DataFrame, lower: bool) -> DataFrame:
    """(gram, n): how often each packed context and byte occurs in all of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sums = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found, n = np.unique(packed_contexts(lower_ascii(data) if lower else data, offsets)[0], return_counts=True)
                grams, _, place = distinct(np.concatenate([grams, found]))
                sums = np.bincount(place, weights=np.concatenate([sums, n]), minlength=len(grams)).astype(np.int64)
                if len(grams) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(sums)], names=["gram", "n"])
                    grams, sums = grams[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(sums)], names=["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class BackoffModel:
    """Log10-probabilities of bytes by context. ``levels[k - 1]`` holds, for contexts of k bytes:
    the sorted contexts, what each adds for bytes not seen after it, the sorted contexts with a
    byte, and their log10-probabilities."""

    single: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log10_of(self, grams: np.ndarray) -> np.ndarray:
        """Log10-probability of each gram's newest byte after the longest context the model has."""
        result = self.single[(grams & np.uint64(255)).astype(np.int64)]
        for k, (contexts, backoff, seen, logs) in enumerate(self.levels, 1):
            if not len(contexts):
                continue
            context, gram = (grams >> np.uint64(8)) & np.uint64(mask(k)), grams & np.uint64(mask(k + 1))
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = np.flatnonzero(contexts[at] == context)
            spot = np.minimum(np.searchsorted(seen, gram[known]), len(seen) - 1)
            result[known] = np.where(seen[spot] == gram[known], logs[spot], backoff[at[known]] + result[known])
        return result


def score_texts(docs: DataFrame, model: BackoffModel, lower: bool, text: str, id_col: str) -> DataFrame:
    """``id_col``, n_bytes (end symbol included) and log10_probability of every row; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                keys, bounds, _ = packed_contexts(lower_ascii(data) if lower else data, offsets)
                grams, _, place = distinct(keys)
                sums = np.add.reduceat(shared.value.log10_of(grams)[place], bounds[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(np.diff(bounds)), pa.array(sums)], names=["id", "n_bytes", "log10_probability"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .mapInArrow(score, f"id {id_type}, n_bytes long, log10_probability double").withColumnRenamed("id", id_col)
    )
