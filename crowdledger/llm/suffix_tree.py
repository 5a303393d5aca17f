"""Text probabilities from a probabilistic suffix tree over bytes.

The tree keeps a context if it is frequent enough and what follows it differs, by
Kullback-Leibler divergence, from what follows the longest shorter context that was kept.
Next-byte distributions are smoothed with that shorter context's. A text is scored with the
longest kept context at every byte, so words that training never met are spelled out in full.

Counts come from all training texts, and a context needs the same few occurrences however
large the corpus is, so the tree grows with it. The tree lies in parts. Every task has the
few contexts that are common everywhere; below them, each range of contexts has its own
subtrees, grows them from the counts of all chunks of texts and answers what the chunks ask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.byte_contexts import BackoffModel, mask, packed_contexts
from crowdledger.llm.chunks import chunk_parts, deal, range_bits, ranges_of
from crowdledger.llm.text_arrays import distinct, lower_ascii, mix, span_hashes, text_slices, word_spans
from crowdledger.session import checkpoint_dir

# Bytes of context: with the byte after it, a context fills a 64-bit integer.
LONGEST = 7
LEAST_COUNT = 30
LEAST_DIVERGENCE = 0.01
# A context is common from this share of a sample's bytes. That only decides where its counts lie.
COMMON = 1e-3
SAMPLE_BYTES = 4_000_000
# Log10-probabilities go back to the chunks in whole steps of this fraction, down to -16.
LOG_STEPS = 4096
# The more text a chunk has, the more of its contexts repeat, and the less it asks.
TREE_CHUNK_BYTES = 5_000_000
# A chunk's texts are split into words and contexts in parts of this size, as that takes many times their bytes.
PART_BYTES = 500_000


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct contexts with a byte of each slice of ``texts``, and their counts."""
    for _, _, data, offsets in text_slices(texts):
        yield np.unique(packed_contexts(lower_ascii(data), offsets, LONGEST)[0], return_counts=True)


def _first_rare(grams: np.ndarray, common: list[np.ndarray]) -> np.ndarray:
    """Length of each gram's shortest context that is not common; LONGEST + 1 if all are."""
    length, rows = np.zeros(len(grams), dtype=np.int64), np.arange(len(grams))
    for k, contexts in enumerate(common):
        length[rows] = k
        if not len(contexts):
            return length
        context = (grams[rows] >> np.uint64(8)) & np.uint64(mask(k))
        rows = rows[contexts[np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)] == context]
    length[rows] = LONGEST + 1
    return length


def common_contexts(texts: DataFrame, size: int) -> list[np.ndarray]:
    """For each length from 0, the sorted contexts that are common in a sample of ``texts`` (text)."""
    sample = texts.where(F.rand(7) < SAMPLE_BYTES / max(size, 1)).toArrow()["text"]
    found = [x for part in sample.chunks for x in _grams(part)]
    common = [np.zeros(1, dtype=np.uint64)]
    for k in range(1, LONGEST + 1):
        contexts, _, place = distinct(np.concatenate([np.empty(0, np.uint64), *[(g >> np.uint64(8)) & np.uint64(mask(k)) for g, _ in found]]))
        sums = np.bincount(place, weights=np.concatenate([np.empty(0), *[n for _, n in found]]), minlength=len(contexts))
        common.append(contexts[sums >= COMMON * sums.sum()])
    return common


def count_common(texts: DataFrame, common: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length, the common contexts with a byte in order, and their counts in all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.array([mask(k + 1) for k in range(LONGEST + 1)], dtype=np.uint64)
        for batch in batches:
            for grams, n in _grams(batch.column(0)):
                # Each gram counts once, under its longest common context.
                longest = _first_rare(grams, common) - 1
                short = grams & masks[longest]
                for k in np.unique(longest):
                    keys, _, place = distinct(short[longest == k])
                    sums = np.bincount(place, weights=n[longest == k]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), k)), pa.array(keys.view(np.int64)), pa.array(sums)], names=["k", "gram", "n"])

    found = texts.mapInArrow(count, "k long, gram long, n long").groupBy("k", "gram").agg(F.sum("n").alias("n")).toPandas()
    length, grams, n = found.k.to_numpy(), found.gram.to_numpy(np.int64).view(np.uint64), found.n.to_numpy(float)
    counts = {}
    for k in range(LONGEST + 1):
        # A context's occurrences include those of the longer ones that end with it.
        keys, _, place = distinct(grams[length >= k] & np.uint64(mask(k + 1)))
        if len(keys):
            counts[k] = keys, np.bincount(place, weights=n[length >= k])
    return counts


def _level(grams: np.ndarray, n: np.ndarray, below: np.ndarray, least_count: int, least_divergence: float) -> tuple[np.ndarray, ...]:
    """For sorted contexts of one length with a byte, their counts and their probabilities after the
    shorter context: where each context starts, each gram's context, which contexts are kept,
    the weight of the shorter context, and the smoothed probabilities."""
    contexts = grams >> np.uint64(8)
    first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(grams))))
    total, size = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(float), first)
    share = n / np.maximum(total, 1)[row]
    divergence = np.add.reduceat(share * np.log(np.where(n > 0, share, 1) / below), first)
    # As much weight for the shorter context as there are different next bytes.
    every = np.maximum(total + size, 1)
    return first, row, (total >= max(least_count, 1)) & (divergence >= least_divergence), size / every, (n + size[row] * below) / every[row]


def grow_tree(counts: dict[int, tuple[np.ndarray, np.ndarray]], least_count: int, least_divergence: float) -> BackoffModel:
    """The tree over the contexts whose next bytes diverge from their kept suffix's."""
    single = np.full(256, 0.5)
    if 0 in counts:
        np.add.at(single, counts[0][0].astype(np.int64), counts[0][1])
    model = BackoffModel(np.log10(single / single.sum()), [])
    for k in range(1, LONGEST + 1):
        grams, n = counts.get(k, (np.empty(0, np.uint64), np.empty(0)))
        if len(grams):
            first, row, keep, backoff, p = _level(grams, n, 10.0 ** model.log10_of(grams), least_count, least_divergence)
            kept = keep[row]
            model.levels.append(((grams[first] >> np.uint64(8))[keep], np.log10(backoff[keep]), grams[kept], np.log10(p[kept])))
        else:
            model.levels.append((grams, n, grams, n))
    return model


def grow_below(grams: np.ndarray, n: np.ndarray, common: list[np.ndarray], top: BackoffModel, least_count: int, least_divergence: float) -> np.ndarray:
    """Log10-probabilities of distinct ``grams`` by the whole tree, which is ``top`` and the subtrees of
    their rarer contexts. All grams of such a context are given, with their training counts."""
    logs, rare = top.log10_of(grams), _first_rare(grams, common)
    for k in range(1, LONGEST + 1):
        rows = np.flatnonzero(rare <= k)
        if len(rows):
            keys, at, place = distinct(grams[rows] & np.uint64(mask(k + 1)))
            below = 10.0 ** logs[rows[at]]
            _, row, keep, _, p = _level(keys, np.bincount(place, weights=n[rows], minlength=len(keys)), below, least_count, least_divergence)
            logs[rows] = np.log10(np.where(keep[row], p, below))[place]
    return logs


def _turn(grams: np.ndarray) -> np.ndarray:
    """The newest byte of the context first, then the older ones, then the byte after it. In this order
    grams with the same kept context are neighbours, so they and their answers compress well."""
    swapped = grams.byteswap()
    return (swapped << np.uint64(8)) | (swapped >> np.uint64(56))


def _turn_back(turned: np.ndarray) -> np.ndarray:
    return ((turned >> np.uint64(8)) | (turned << np.uint64(56))).byteswap()


def _pack(values: np.ndarray) -> bytes:
    """The number of values, then compressed their first bytes, their second bytes and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    packed, size = data.as_buffer(), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], size * int.from_bytes(packed[:8].to_pybytes(), "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def _by_range(turned: np.ndarray, common: list[np.ndarray], bits: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order of sorted ``turned`` grams by range, and (range, begin, end) in it. Contexts with the same
    shortest rare context share a range. The ranges are negative, beside those of words."""

    def ranges_of_grams(grams: np.ndarray, common: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rare = _first_rare(grams, common)
        masks = np.array([mask(min(k, LONGEST)) for k in range(LONGEST + 2)], dtype=np.uint64)
        hashes = mix(((grams >> np.uint64(8)) & masks[rare]) + (np.minimum(rare, LONGEST).astype(np.uint64) << np.uint64(60)))
        return rare, (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), dtype=np.int64)

    # Most are settled by the newest four bytes of their context, which neighbours share.
    near = turned >> np.uint64(32)
    heads = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]])) if len(near) else np.empty(0, dtype=np.int64)
    size = np.diff(np.append(heads, len(turned)))
    rare, ranges = ranges_of_grams(_turn_back(turned[heads]), common[:5])
    far = np.flatnonzero(np.repeat(rare > LONGEST, size))
    ranges = np.repeat(ranges, size)
    ranges[far] = ranges_of_grams(_turn_back(turned[far]), common)[1]
    # Small integers are sorted by counting.
    order = np.argsort(ranges.astype(np.uint16) if bits <= 16 else ranges, kind="stable")
    found, begin = np.unique(ranges[order], return_index=True)
    return order, list(zip((-1 - found).tolist(), begin.tolist(), [*begin[1:].tolist(), len(turned)]))


def _ask_tree(chunk: int, turned: np.ndarray, counts: np.ndarray, common: list[np.ndarray], bits: int) -> pa.Table:
    """A chunk's distinct contexts with a byte by range, with their counts in training texts."""
    order, parts = _by_range(turned, common, bits)
    turned, counts = turned[order], counts[order].astype(np.uint32)
    return pa.table({
        "range": pa.array([k for k, _, _ in parts], pa.int64()),
        "chunk": pa.array([chunk] * len(parts), pa.int64()),
        "words": pa.array([_pack(turned[a:b]) for _, a, b in parts], pa.binary()),
        "counts": pa.array([_pack(counts[a:b]) for _, a, b in parts], pa.binary()),
    })


def _ask(chunk: int, words: np.ndarray, learn: np.ndarray, bits: int) -> pa.Table:
    """A chunk's distinct words by hash range, with their counts in training texts."""
    keys, _, place = distinct(words)
    counts = np.bincount(place, weights=learn, minlength=len(keys)).astype(np.uint32)
    parts = ranges_of(keys, bits)
    return pa.table({
        "range": pa.array([k for k, _, _ in parts], pa.int64()),
        "chunk": pa.array([chunk] * len(parts), pa.int64()),
        "words": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for _, a, b in parts], pa.binary()),
    })


def _tell(asked: pa.Table) -> pa.Table:
    """The total counts of one range's words for every chunk, and in a row without a chunk the
    range's training tokens and distinct training words."""
    words = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in asked["words"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in asked["counts"]])
    keys, _, place = distinct(np.concatenate(words))
    sums = np.bincount(place, weights=counts, minlength=len(keys)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    told = [sums[place[b - len(w) : b]].tobytes() for w, b in zip(words, ends)]
    rows = len(told)
    return pa.table({
        "range": pa.array([*asked["range"].to_pylist(), 0]), "chunk": pa.array([*asked["chunk"].to_pylist(), None], pa.int64()),
        "counts": pa.array([*told, None], pa.binary()), "tokens": pa.array([0] * rows + [int(sums.sum())]), "different": pa.array([0] * rows + [int((sums > 0).sum())]),
    })


def read_chunk(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's tokens, which are each text's words and an end (0), with the number of every text's;
    and its turned contexts with a byte, with the number of every text's."""
    tokens, n_tokens, turned, n_bytes = [], [], [], []
    for data, offsets in chunk_parts(table, PART_BYTES):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets)
        tokens.append(np.insert(span_hashes(data, starts, ends), first[1:], np.uint64(0)))
        n_tokens.append(np.diff(first) + 1)
        contexts, bounds, _ = packed_contexts(data, offsets, LONGEST)
        turned.append(_turn(contexts))
        n_bytes.append(np.diff(bounds))
    return np.concatenate(tokens), np.concatenate(n_tokens), np.concatenate(turned), np.concatenate(n_bytes)


def by_newest(turned: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of ``turned`` grams for one newest byte after the other. What is found in this order is in
    order as a whole, and sorting needs room for one byte's grams only."""
    newest = (turned >> np.uint64(56)).astype(np.uint8)
    order = np.argsort(newest, kind="stable").astype(np.uint32 if len(turned) < 1 << 32 else np.int64)
    ends = np.cumsum(np.bincount(newest, minlength=256))
    for begin, end in zip([0, *ends[:-1]], ends):
        if begin < end:
            yield order[begin:end]


def places(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams in order, and each one's place among them."""
    found, size, place = [turned[:0]], 0, np.empty(len(turned), dtype=np.uint32 if len(turned) < 1 << 32 else np.int64)
    for rows in by_newest(turned):
        grams, _, at = distinct(turned[rows])
        place[rows] = at + size
        found.append(grams)
        size += len(grams)
    return np.concatenate(found), place


def _learned(turned: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams in order, and how many of each stand where ``learn`` holds."""
    found, counts = [turned[:0]], [np.empty(0, dtype=np.int64)]
    for rows in by_newest(turned):
        # With counts, numpy sorts instead of hashing, which is faster here.
        own = turned[rows]
        grams, (seen, n) = np.unique(own, return_counts=True)[0], np.unique(own[learn[rows]], return_counts=True)
        found.append(grams)
        counts.append(np.zeros(len(grams), dtype=np.int64))
        counts[-1][np.searchsorted(grams, seen)] = n
    return np.concatenate(found), np.concatenate(counts)


def text_log_probabilities(docs: DataFrame, learn: Column, text: str = "text", least_count: int = LEAST_COUNT, least_divergence: float = LEAST_DIVERGENCE) -> DataFrame:
    """``docs`` without the text, with the model's log10-probability of each as ``score``.

    The score is the sum over all bytes, spaces and end of the tree's own probabilities. Both models learn from the rows where ``learn`` holds; A-Z count as a-z. ``base_score`` is the
    log10-probability by word frequencies alone (add one half), for comparison, with n_tokens (words
    and an end), n_known (those met in training) and train_tokens. Null texts are empty and have
    one token. Input columns with these names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    names = [c for c in docs.columns if c != text]
    dealt, size = deal(docs.withColumn("_learn", F.coalesce(learn, F.lit(False))), text, TREE_CHUNK_BYTES)
    bits, tree_bits = range_bits(size // 20), range_bits(size // 2, most=4_000_000)
    texts = docs.where(learn).select(F.col(text).alias("text"))
    common = common_contexts(texts, size)
    shared = docs.sparkSession.sparkContext.broadcast((common, grow_tree(count_common(texts, common), least_count, least_divergence)))

    def ask(table: pa.Table) -> pa.Table:
        tokens, n_tokens, turned, n_bytes = read_chunk(table)
        learns, chunk = table["_learn"].to_numpy().astype(float), table["_chunk"][0].as_py()
        words = _ask(chunk, tokens, np.repeat(learns, n_tokens), bits)
        return pa.concat_tables([words, _ask_tree(chunk, *_learned(turned, np.repeat(learns > 0, n_bytes)), shared.value[0], tree_bits)])

    def tell(asked: pa.Table) -> pa.Table:
        if asked["range"][0].as_py() >= 0:
            return _tell(asked)
        grams = [_unpack(x, np.uint64) for x in asked["words"]]
        ends, none = np.cumsum([len(g) for g in grams]), pa.array([0] * len(grams))
        starts = [0, *ends[:-1]]
        keys, place = places(np.concatenate(grams))
        del grams
        counts = np.zeros(len(keys))
        for a, b, n in zip(starts, ends, asked["counts"]):
            # A chunk asks for each gram once.
            counts[place[a:b]] += _unpack(n, np.uint32)
        logs = grow_below(_turn_back(keys), counts, *shared.value, least_count, least_divergence)
        logs = np.minimum(np.round(logs * -LOG_STEPS), 65535).astype(np.uint16)
        told = pa.array([_pack(logs[place[a:b]]) for a, b in zip(starts, ends)], pa.binary())
        return pa.table({"range": asked["range"], "chunk": asked["chunk"], "counts": told, "tokens": none, "different": none})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return table.select(names).append_column("n_tokens", pa.array([], pa.int64())).append_column("n_known", pa.array([], pa.int64())).append_column("_sum", pa.array([], pa.float64())).append_column("score", pa.array([], pa.float64()))
        tokens, n_tokens, turned, n_bytes = read_chunk(table)
        keys, _, place = distinct(tokens)
        told = dict(zip(replies["range"].to_pylist(), replies["counts"]))
        counts = np.concatenate([np.frombuffer(told[k].as_buffer(), dtype=np.int64) for k, _, _ in ranges_of(keys, bits)])[place]
        grams, spot = places(turned)
        del turned
        order, parts = _by_range(grams, shared.value[0], tree_bits)
        logs = np.empty(len(grams))
        logs[order] = np.concatenate([_unpack(told[k], np.uint16) for k, _, _ in parts]) / -LOG_STEPS
        first = np.cumsum(n_tokens) - n_tokens
        return (
            table.select(names).append_column("n_tokens", pa.array(n_tokens.astype(np.int64)))
            .append_column("n_known", pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)))
            .append_column("_sum", pa.array(np.add.reduceat(np.log10(counts + 0.5), first)))
            .append_column("score", pa.array(np.add.reduceat(logs[spot], np.cumsum(n_bytes) - n_bytes)))
        )

    by_chunk = dealt.groupBy("_chunk")
    told = by_chunk.applyInArrow(ask, "range long, chunk long, words binary, counts binary").groupBy("range").applyInArrow(tell, "range long, chunk long, counts binary, tokens long, different long")
    totals = told.where("chunk IS NULL").agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("train_tokens"), F.coalesce(F.sum("different"), F.lit(0)).alias("_different"))
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    scored = by_chunk.cogroup(told.where("chunk IS NOT NULL").groupBy("chunk")).applyInArrow(score, f"{kinds}n_tokens long, n_known long, _sum double, score double")
    # The totals are a single row.
    scored = scored.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
    base = F.col("_sum") - F.col("n_tokens") * F.log10(F.col("train_tokens") + 0.5 * (F.col("_different") + 1))
    return scored.select(*[F.col(f"`{c}`") for c in names], "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")
