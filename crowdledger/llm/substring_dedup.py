"""Removal of long word passages that occur more than once in the corpus.

Two equal passages of ``window`` words, wherever they start, share an equal stretch at
positions of the same difference-cover class. So only stretches that start at cover
positions (5 in 21) are counted over the corpus. Around repeated stretches the full
windows are hashed and counted as well, and words under a repeated window are cut out.

Texts lie in chunks, each of which asks about its distinct hashes once and gets back one bit
for each. All steps read the texts from one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crowdledger.llm.chunks import chunk_texts, deal, range_bits, ranges_of
from crowdledger.llm.text_arrays import distinct, sequence_hashes, span_hashes, word_spans

PERIOD = 21
# Differences of these positions give every distance modulo the period.
COVER = np.isin(np.arange(PERIOD), [0, 1, 4, 14, 16])

ASK = "step int, range long, chunk long, hashes binary, twice binary"
TELL = "step int, range long, chunk long, repeated binary"


class Passages:
    """Word hashes of a chunk, and the stretches and windows in it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.starts, ends, self.first = word_spans(data, offsets)
        self.words = span_hashes(data, self.starts, ends)
        count = np.diff(self.first)
        self.place = np.arange(len(self.words)) - np.repeat(self.first[:-1], count)
        self.left = np.repeat(self.first[1:], count) - np.arange(len(self.words))
        self.window = window

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the stretches at cover positions."""
        length = self.window - PERIOD + 1
        at = np.flatnonzero(COVER[self.place % PERIOD] & (self.left >= length))
        return at, sequence_hashes(self.words, at, at + length)

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows that begin at most a period before ``at``."""
        near = _covered(np.maximum(at - PERIOD + 1, at - self.place[at]), at + 1, len(self.words))
        begin = np.flatnonzero(near & (self.left >= self.window))
        return begin, sequence_hashes(self.words, begin, begin + self.window)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks of the positions inside any span start:end."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _ask(step: int, chunk: int, hashes: np.ndarray, bits: int) -> pa.Table:
    """A chunk's distinct hashes by range, with marks on those that it holds twice."""
    keys, _, place = distinct(hashes)
    twice = np.bincount(place, minlength=len(keys)) > 1
    parts = ranges_of(keys, bits)
    return pa.table({
        "step": pa.array([step] * len(parts), pa.int32()),
        "range": pa.array([k for k, _, _ in parts], pa.int64()),
        "chunk": pa.array([chunk] * len(parts), pa.int64()),
        "hashes": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
        "twice": pa.array([np.packbits(twice[a:b]).tobytes() for _, a, b in parts], pa.binary()),
    })


def _tell(asked: pa.Table) -> pa.Table:
    """For all chunks' hashes of one range, which ones occur twice or more."""
    hashes = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in asked["hashes"]]
    keys, _, place = distinct(np.concatenate(hashes))
    twice = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), dtype=np.uint8), count=len(h)) for x, h in zip(asked["twice"], hashes)])
    repeated = (np.bincount(place, weights=1.0 + twice, minlength=len(keys)) > 1)[place]
    ends = np.cumsum([len(h) for h in hashes])
    bits = [np.packbits(repeated[b - len(h) : b]).tobytes() for h, b in zip(hashes, ends)]
    return asked.select(["step", "range", "chunk"]).append_column("repeated", pa.array(bits, pa.binary()))


def _told(replies: pa.Table, step: int, hashes: np.ndarray, bits: int) -> np.ndarray:
    """The replies to a chunk, as a mark for each of ``hashes``."""
    keys, _, place = distinct(hashes)
    marks = np.zeros(len(keys), dtype=bool)
    told = {k: packed for at, k, packed in zip(replies["step"].to_pylist(), replies["range"].to_pylist(), replies["repeated"]) if at == step}
    for k, a, b in ranges_of(keys, bits):
        marks[a:b] = np.unpackbits(np.frombuffer(told[k].as_buffer(), dtype=np.uint8), count=b - a)
    return marks[place]


def cut_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` without the words that lie in a passage of ``window`` words found twice or more,
    in one text or several, copies included; n_words and n_removed count a text's words.

    Cut words go with the white space after them; other text is unchanged. A null text stays
    null. Columns named n_words or n_removed are replaced. ``window`` is at least 25 words.
    """
    docs = docs.drop("n_words", "n_removed")
    given = docs.columns
    # Numbered names inside, so that none clashes with the ones added here.
    docs, text = docs.toDF(*[f"c{k}" for k in range(len(given))]), f"c{given.index(text)}"
    names = [c for c in docs.columns if c != text]
    dealt, size = deal(docs, text)
    bits = range_bits(size // 6 * 5 // PERIOD)

    def ask_anchors(table: pa.Table) -> pa.Table:
        return _ask(1, table["_chunk"][0].as_py(), Passages(*chunk_texts(table), window).anchors()[1], bits)

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return _ask(2, 0, np.empty(0, dtype=np.uint64), bits)
        passages = Passages(*chunk_texts(table), window)
        at, hashes = passages.anchors()
        return _ask(2, table["_chunk"][0].as_py(), passages.windows(at[_told(replies, 1, hashes, bits)])[1], bits)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        data, offsets = chunk_texts(table)
        passages = Passages(data, offsets, window)
        removed = np.zeros(len(passages.words), dtype=bool)
        if replies.num_rows:
            at, hashes = passages.anchors()
            begin, hashes = passages.windows(at[_told(replies, 1, hashes, bits)])
            begin = begin[_told(replies, 2, hashes, bits)]
            removed = _covered(begin, begin + window, len(removed))
        # A word's bytes reach to the next word of its text, or to the text's end.
        last = offsets[1:][np.repeat(np.arange(len(offsets) - 1), np.diff(passages.first))]
        stops = np.minimum(np.append(passages.starts[1:], len(data)), last) if len(last) else last
        stay = ~_covered(passages.starts[removed], stops[removed], len(data))
        kept = np.concatenate([[0], np.cumsum(stay)])[offsets]
        sums = np.concatenate([[0], np.cumsum(removed)])[passages.first]
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stay])])
        texts = pa.compute.if_else(pa.compute.is_valid(table["_text"].combine_chunks()), texts.cast(pa.binary()).cast(pa.string()), pa.scalar(None, pa.string()))
        return table.select(names).append_column("_text", texts).append_column("n_words", pa.array(np.diff(passages.first).astype(np.int64))).append_column("n_removed", pa.array(np.diff(sums).astype(np.int64)))

    by_chunk = dealt.groupBy("_chunk")
    anchors = by_chunk.applyInArrow(ask_anchors, ASK).groupBy("range").applyInArrow(_tell, TELL)
    windows = by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(ask_windows, ASK).groupBy("range").applyInArrow(_tell, TELL)
    kinds = StructType([StructField(c, docs.schema[c].dataType) for c in names]).add("_text", "string").add("n_words", "long").add("n_removed", "long")
    result = by_chunk.cogroup(anchors.union(windows).groupBy("chunk")).applyInArrow(cut, kinds)
    return result.select(*[F.col("_text" if c == text else c).alias(name) for c, name in zip(docs.columns, given)], "n_words", "n_removed")

