"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position a probability
for each language. A document's probabilities are the normalized geometric mean over all of
its positions. It is trained in numpy by backpropagation through time, on words from a
bounded sample of labelled documents that holds the languages in equal parts.

A position's label depends on its word alone, so the network runs once per distinct word of
a slice of texts, and the results count as often as the word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import distinct, lower_ascii, span_hashes, text_slices, word_spans

HIDDEN = 16
# Longer words are read in parts of this many bytes.
PART = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_network(languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights: for each direction the input table, the recurrent matrix and its bias; then the output."""
    net = {}
    for way in ("ahead", "back"):
        net[f"in_{way}"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
        net[f"re_{way}"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN))
        net[f"bias_{way}"] = np.zeros(3 * HIDDEN)
    net["out"] = rng.normal(0, 0.1, (2 * HIDDEN, languages))
    net["out_bias"] = np.zeros(languages)
    return {k: v.astype(np.float32) for k, v in net.items()}


def _read(net: dict, way: str, words: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (position, word, unit) of one direction; ``trace`` receives what training needs."""
    table, recur, bias = net[f"in_{way}"], net[f"re_{way}"], net[f"bias_{way}"]
    states = np.zeros((words.shape[1], len(words), HIDDEN), dtype=np.float32)
    state = np.zeros((len(words), HIDDEN), dtype=np.float32)
    for t in range(words.shape[1]) if way == "ahead" else range(words.shape[1] - 1, -1, -1):
        given, own = table[words[:, t]], state @ recur + bias
        gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((t, state, keep, reset, new, own[:, 2 * HIDDEN :]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def log_probabilities(net: dict, words: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities (position, word, language) for words of equal length, and the hidden states."""
    hidden = np.concatenate([_read(net, way, words, None if traces is None else traces[way]) for way in ("ahead", "back")], axis=2)
    scores = hidden @ net["out"] + net["out_bias"]
    scores -= scores.max(axis=2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), hidden


def gradients(net: dict, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over all positions and its gradients, by backpropagation through time."""
    traces: dict[str, list] = {"ahead": [], "back": []}
    logs, hidden = log_probabilities(net, words, traces)
    rows, total = np.arange(len(words)), words.size
    loss = -logs[:, rows, labels].sum() / total
    wrong = np.exp(logs)
    wrong[:, rows, labels] -= 1
    wrong /= total
    grads = {"out": np.einsum("twh,twl->hl", hidden, wrong), "out_bias": wrong.sum(axis=(0, 1))}
    into = wrong @ net["out"].T
    for k, way in enumerate(("ahead", "back")):
        recur, table = net[f"re_{way}"], np.zeros_like(net[f"in_{way}"])
        d_recur, d_bias, later = np.zeros_like(recur), np.zeros(3 * HIDDEN, dtype=np.float32), 0.0
        for t, before, keep, reset, new, own in reversed(traces[way]):
            d = into[t, :, k * HIDDEN : (k + 1) * HIDDEN] + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (before - new) * keep * (1 - keep)
            d_reset = d_new * own * reset * (1 - reset)
            d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            np.add.at(table, words[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
            d_recur += before.T @ d_own
            d_bias += d_own.sum(axis=0)
            later = d * keep + d_own @ recur.T
        grads |= {f"in_{way}": table, f"re_{way}": d_recur, f"bias_{way}": d_bias}
    return float(loss), grads


def train(words: list[bytes], labels: np.ndarray, languages: int, steps: int = 600, batch: int = 512, rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Fits a network to labelled words with Adam, in batches of words or parts of equal length."""
    parts = [(w[at : at + PART], k) for w, k in zip(words, labels.tolist()) for at in range(0, len(w), PART)]
    words, labels = [w for w, _ in parts], np.array([k for _, k in parts], dtype=np.int64)
    rng = np.random.default_rng(seed)
    net = new_network(languages, rng)
    lengths = np.array([len(w) for w in words])
    by_length = [(np.frombuffer(b"".join(words[i] for i in rows), dtype=np.uint8).reshape(-1, n), labels[rows]) for n in range(1, PART + 1) if len(rows := np.flatnonzero(lengths == n))]
    share = np.array([x.size for x, _ in by_length], dtype=float)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        bytes_, label = by_length[rng.choice(len(by_length), p=share / share.sum())]
        rows = rng.integers(0, len(label), batch)
        _, grads = gradients(net, bytes_[rows], label[rows])
        speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net[k] -= (speed * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def word_scores(net: dict, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum over a word's positions of their log-probabilities, for each word data[start:end]."""
    sums = np.zeros((len(starts), len(net["out_bias"])))
    parts = (ends - starts + PART - 1) // PART
    word = np.repeat(np.arange(len(starts)), parts)
    begin = starts[word] + PART * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(ends[word] - begin, PART)
    for n in np.unique(length).tolist():
        rows = np.flatnonzero(length == n)
        for at in range(0, len(rows), 8192):
            some = rows[at : at + 8192]
            logs, _ = log_probabilities(net, data[begin[some][:, None] + np.arange(n)])
            np.add.at(sums, word[some], logs.sum(axis=0))
    return sums


def training_words(docs: DataFrame, text: str, lang: str, most_docs: int, words_per_doc: int = 200) -> tuple[list[bytes], np.ndarray, list[str]]:
    """Labelled words of about ``most_docs`` different texts, as many of each language if it has them."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang")).withColumn("hash", F.xxhash64("text"))
    # Copies of a text count once, so they take one place.
    different = labelled.select("lang", "hash").distinct()
    counts = different.groupBy("lang").count()
    each = max(1, most_docs // max(1, counts.count()))
    # The lowest hashes of a language are among those below a bound; only these are ranked.
    low = different.join(F.broadcast(counts), "lang").where(F.shiftrightunsigned("hash", 11) / float(1 << 53) * F.col("count") < 2 * each + 50)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.shiftrightunsigned("hash", 11), "hash"))
    places = low.withColumn("rank", rank).where(F.col("rank") <= each).select("lang", "hash")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    drawn = F.slice(F.shuffle(words, F.lit(7)), 1, words_per_doc)
    texts = labelled.join(F.broadcast(places), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))
    sample = texts.select("lang", "hash", drawn.alias("words")).orderBy("lang", "hash").collect()
    languages = sorted({row.lang for row in sample})
    pairs = [(w.encode(), languages.index(row.lang)) for row in sample for w in row.words]
    found = [lower_ascii(np.frombuffer(w, dtype=np.uint8)).tobytes() for w, _ in pairs]
    return found, np.array([k for _, k in pairs], dtype=np.int64), languages


def identify_languages(docs: DataFrame, learn: Column, most_docs: int = 2000, text: str = "text", lang: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, lang_pred and score of every row, learned from the labelled rows where ``learn`` holds.

    ``most_docs`` bounds the training sample. A null text, one without a letter, or any text
    when there is nothing to learn from, is ``und`` with score 0.
    """
    words, labels, languages = training_words(docs.where(learn), text, lang, most_docs)
    net = train(words, labels, len(languages)) if words else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, first = word_spans(data, offsets)
                _, at, place = distinct(span_hashes(data, starts, ends))
                sums = np.zeros((len(starts) + 1, len(languages)))
                np.cumsum(word_scores(net, data, starts[at], ends[at])[place], axis=0, out=sums[1:])
                size = np.concatenate([[0], np.cumsum(ends - starts)])
                mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, size[first[1:]] - size[first[:-1]])[:, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                names = pa.array(languages).take(pa.array(share.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], names, pa.array(share.max(axis=1)), batch.column(2)[row:end]], names=["id", "lang_pred", "score", "letters"])

    id_type = docs.schema[id_col].dataType.simpleString()
    given = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if net is None:
        return given.select(F.col("id").alias(id_col), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = given.mapInArrow(predict, f"id {id_type}, lang_pred string, score double, letters boolean")
    return found.select(F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
