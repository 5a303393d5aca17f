"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period, at least two periods long, that no neighbouring
word extends. Short periods are found by comparing every word with the one that many places
on. Longer ones are found scale by scale: for periods from P to 2P, the words are hashed in
grams of P/2, and each window of grams marks its smallest hash. Inside a run the windows one
period apart are equal, so they mark equal grams one period apart. Such pairs are then
extended to both sides as far as the words agree.

Texts are taken whole, each by one task. The work is close to linear in the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import SequenceHashes, covered, span_hashes, text_column, text_slices, word_spans

# Periods below this one are compared directly.
SHORT = 16
_NEVER = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, rest: np.uint64) -> np.ndarray:
    """``pick`` over values[i : i + width] for every i, with ``rest`` beyond the end."""
    rows = -(-len(values) // width) + 1
    blocks = np.full(rows * width, rest, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(rows, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _marked(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose gram is the smallest of a window of ``width`` grams; all of them if there are several."""
    least = _sliding(grams, width, np.minimum, _NEVER)
    # The largest of the minima of the windows that hold a position, which end with the window that starts there.
    most = _sliding(np.concatenate([np.zeros(width - 1, dtype=np.uint64), least]), width, np.maximum, np.uint64(0))[: len(grams)]
    return np.flatnonzero((grams == most) & (grams != _NEVER))


def _agreement(hashes: SequenceHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, side: int) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on (``side`` 1) or before them (-1), at most ``most``."""
    least, most = np.zeros_like(most), most.copy()
    while (least < most).any():
        size = (least + most + 1) // 2
        if side > 0:
            equal = hashes(a, a + size) == hashes(b, b + size)
        else:
            equal = hashes(a - size, a) == hashes(b - size, b)
        least, most = np.where(equal, size, least), np.where(equal, most, size - 1)
    return least


def _seeds(grams: np.ndarray, scale: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) of equal marked grams between ``scale`` and twice that apart, at least one for
    every run with such a period.

    Grams at most half their length apart repeat each other, which makes a chain with one step.
    Two of the same chain never show a longer period. Of two chains, each distance counts once.
    """
    marked = _marked(grams, scale - gram + 1)
    marked = marked[np.argsort(grams[marked], kind="stable")]
    if not len(marked):
        return marked, marked
    steps = np.diff(marked)
    linked = (grams[marked[1:]] == grams[marked[:-1]]) & (steps <= gram // 2)
    heads = np.flatnonzero(np.concatenate([[True], ~linked]))
    first, last = marked[heads], marked[np.append(heads[1:], len(marked)) - 1]
    step = np.gcd.reduceat(np.concatenate([[0], np.where(linked, steps, 0)]), heads)
    code = grams[first]
    positions, periods = [], []
    for ahead in range(1, len(first)):
        a, b = np.arange(len(first) - ahead), np.arange(ahead, len(first))
        near = (code[a] == code[b]) & (first[b] - last[a] < 2 * scale)
        if not near.any():
            break
        a, b = a[near], b[near]
        by = np.maximum(np.gcd(step[a], step[b]), 1)
        count = ((last[b] - first[b]) + (last[a] - first[a])) // by + 1
        pair = np.repeat(np.arange(len(a)), count)
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        period = (first[b] - last[a])[pair] + turn * by[pair]
        fits = (period >= scale) & (period < 2 * scale)
        pair, period = pair[fits], period[fits]
        positions.append(np.maximum(first[a][pair], first[b][pair] - period))
        periods.append(period)
    return (np.concatenate(positions), np.concatenate(periods)) if positions else (marked[:0], marked[:0])


def find_runs(words: np.ndarray, bounds: np.ndarray, least_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of all runs of ``least_length`` words or more, by start, then period.

    ``words`` are word hashes, text after text, and ``bounds`` where each text begins, and the end.
    """
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    found = [np.empty((0, 3), dtype=np.int64)]
    for period in range(1, min(SHORT, len(words))):
        same = (words[:-period] == words[period:]) & (end[:-period] > np.arange(period, len(words)))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8))).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= max(least_length, 2 * period) - period]
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)]))
    scale = SHORT
    while len(sizes) and 2 * scale <= sizes.max():
        # Only texts that are long enough for a run of this scale.
        text = np.flatnonzero(sizes >= 2 * scale)
        place = np.flatnonzero(np.repeat(sizes >= 2 * scale, sizes))
        start = np.repeat(np.cumsum(sizes[text]) - sizes[text], sizes[text])
        stop = start + np.repeat(sizes[text], sizes[text])
        hashes, gram = SequenceHashes(words[place]), scale // 2
        grams = np.full(len(place), _NEVER)
        whole = np.flatnonzero(np.arange(len(place)) + gram <= stop)
        grams[whole] = np.minimum(hashes(whole, whole + gram), _NEVER - np.uint64(1))
        at, period = _seeds(grams, scale, gram)
        inside = at + period < stop[at]
        at, period = at[inside], period[inside]
        begin = at - _agreement(hashes, at, at + period, at - start[at], -1)
        finish = at + period + _agreement(hashes, at, at + period, stop[at] - at - period, 1)
        long = finish - begin >= np.maximum(least_length, 2 * period)
        begin, finish, period = begin[long], finish[long], period[long]
        found.append(np.column_stack([place[begin], place[finish - 1] + 1, period]))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has the multiples of its period.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def collapse_runs(docs: DataFrame, text: str = "text", least_length: int = 12) -> DataFrame:
    """``docs`` with every run cut down to its first period.

    ``runs`` lists each text's runs of ``least_length`` words or more by start, then period: start
    (number of the first word, from 0), length and period in words. n_words counts the words before the
    cut. What is left of a text is joined by single spaces; a null text stays null, without runs.
    Input columns named n_words or runs are replaced.
    """
    docs = docs.drop("n_words", "runs")
    at = docs.columns.index(text)
    places = [f"c{i}" for i in range(len(docs.columns))]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, row_end, data, offsets in text_slices(batch.column(at)):
                part = batch.slice(row, row_end - row)
                starts, ends, first = word_spans(data, offsets)
                begin, finish, period = find_runs(span_hashes(data, starts, ends), first, least_length)
                kept = np.flatnonzero(~covered(begin + period, finish, len(starts)))
                owner = np.searchsorted(first, kept, side="right")
                spaced = np.append(owner[1:] == owner[:-1], False)[: len(kept)]
                sizes = ends[kept] - starts[kept]
                joined = np.insert(data[covered(starts[kept], ends[kept], len(data))], np.cumsum(sizes)[spaced], 0x20)
                texts = text_column(joined, np.concatenate([[0], np.cumsum(sizes + spaced)])[np.searchsorted(kept, first)])
                texts = pa.compute.if_else(part.column(at).is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())
                run_text = np.searchsorted(first, begin, side="right") - 1
                values = [begin - first[run_text], finish - begin, period]
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, first).astype(np.int32)), pa.StructArray.from_arrays([pa.array(x) for x in values], ["start", "length", "period"]))
                columns = [texts if i == at else part.column(i) for i in range(len(places))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), runs], names=[*places, "n_words", "runs"])

    kinds = ", ".join(f"{place} {field.dataType.simpleString()}" for place, field in zip(places, docs.schema))
    result = docs.toDF(*places).mapInArrow(collapse, f"{kinds}, n_words long, runs array<struct<start:long,length:long,period:long>>")
    return result.select(*[F.col(place).alias(c) for place, c in zip(places, docs.columns)], "n_words", "runs")
