"""Ranked search of short texts' terms in a large set of documents, by two trees.

The documents' scores for an item are sums over its terms, so an item and a document are
vectors over the terms, and the score is their inner product. Blocks of documents and the
items are each arranged in a tree in which likes lie together; every node holds the largest
coordinate of what is below it. The product of two nodes is no less than any score below
them. Pairs of nodes are dropped when it is less than the weakest score that still counts
for the node's items, and only what is left at the bottom is scored in full. The result is
exact.

Items are taken in blocks of bounded size, each with one pass over the documents' terms.
Scores are whole numbers below 2^53, so sums in doubles are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import lower_ascii, span_hashes, text_slices, word_spans
from crowdledger.stage_tables import StageTables

# Characters between terms: all ASCII ones but letters and digits.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[0x80:] = False
for first, last in (b"09", b"AZ", b"az"):
    _BETWEEN[first : last + 1] = False

# Bytes of item texts whose terms every task holds at a time.
ITEM_BYTES = 2_000_000
# Documents in a tree, and items and documents at the bottom of the trees.
BLOCK, ITEM_LEAF, DOC_LEAF = 1024, 8, 32


def term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, hashes of all terms, where each row's terms begin) of slices of texts."""
    for row, end, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        yield row, end, span_hashes(data, starts, ends), first


def item_terms(items: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, sorted distinct terms, and a row per item with 1 for each of its terms. Rows with the same id are one item."""
    ids = items["id"].combine_chunks().dictionary_encode()
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    owner, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
    codes = ids.indices.to_numpy(zero_copy_only=False)
    for row, end, hashes, first in term_hashes(items["text"].combine_chunks()):
        owner.append(np.repeat(codes[row:end], np.diff(first)))
        found.append(hashes)
    terms, place = np.unique(np.concatenate(found), return_inverse=True)
    has = np.zeros((len(ids.dictionary), len(terms)), dtype=np.float32)
    has[np.concatenate(owner), place] = 1
    return ids.dictionary, terms, has


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, tf): each document's number of terms, and those of ``terms`` in it with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, first in term_hashes(batch.column("text")):
                at = np.searchsorted(terms, hashes)
                known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else at[:0]
                owner = np.searchsorted(first, known, side="right") - 1
                pairs, tf = np.unique(owner * len(terms) + at[known], return_counts=True)
                owner, term = np.divmod(pairs, max(len(terms), 1))
                bounds = pa.array(np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(tf.astype(np.int32)))],
                    names=["doc_id", "n", "terms", "tf"],
                )

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, tf array<int>")


def likeness_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which similar rows are neighbours: each half, quarter and so on splits along the
    direction in which its rows differ most."""
    vectors = vectors / max(vectors.max(initial=0), 1)
    groups = [np.arange(len(vectors))]
    while len(groups[0]) > leaf:
        halves = []
        for rows in groups:
            part = vectors[rows] - vectors[rows].mean(axis=0)
            way = part[np.argmax((part * part).sum(axis=1))]
            for _ in range(4):
                way = (part @ way) @ part
                way = way / max(np.linalg.norm(way), 1e-30)
            rows = rows[np.argsort(part @ way, kind="stable")]
            halves += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        groups = halves
    return np.concatenate(groups)


def tree(vectors: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The largest coordinates below each node, level by level from the root. Leaves have ``leaf`` rows
    and each other node two children; the end is filled up with zeros."""
    leaves = 1 << (max(1, -(-len(vectors) // leaf)) - 1).bit_length()
    full = np.zeros((leaves * leaf, vectors.shape[1]), dtype=np.float64)
    full[: len(vectors)] = vectors
    levels = [full.reshape(leaves, leaf, -1).max(axis=1)]
    while len(levels[0]) > 1:
        levels.insert(0, levels[0].reshape(len(levels[0]) // 2, 2, -1).max(axis=1))
    return levels


class ItemTree:
    """The items of a search with their trees and the best documents found so far."""

    def __init__(self, has: np.ndarray, weights: np.ndarray, k: int, floors: np.ndarray):
        self.order = likeness_order(has, ITEM_LEAF)
        self.has, self.k = has[self.order], k
        self.levels = [x * weights for x in tree(self.has, ITEM_LEAF)]
        self.weights = weights
        # A document must reach its item's floor, whose k-th best score is known to be no less.
        self.floors = np.maximum(floors[self.order], 1)
        self.found = [(np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=np.int64))]

    def _least(self, nodes: int) -> np.ndarray:
        """The weakest floor of the items below each node of a level."""
        full = np.full(len(self.levels[-1]) * ITEM_LEAF, np.inf)
        full[: len(self.floors)] = self.floors
        return full.reshape(nodes, -1).min(axis=1)

    def search(self, docs: np.ndarray, ids: np.ndarray) -> None:
        """Meets the items with a block of documents: a row of term shares and an id each."""
        order = likeness_order(docs, DOC_LEAF)
        docs, ids = docs[order], ids[order]
        levels = tree(docs, DOC_LEAF)
        alive = np.ones((1, 1), dtype=bool)
        for depth in range(max(len(self.levels), len(levels))):
            items, nodes = self.levels[min(depth, len(self.levels) - 1)], levels[min(depth, len(levels) - 1)]
            alive = alive.repeat(len(items) // alive.shape[0], axis=0).repeat(len(nodes) // alive.shape[1], axis=1)
            alive &= items @ nodes.T >= self._least(len(items))[:, None]
            if not alive.any():
                return
        for node in np.flatnonzero(alive.any(axis=1)):
            items = np.arange(node * ITEM_LEAF, min((node + 1) * ITEM_LEAF, len(self.has)))
            rows = np.flatnonzero(alive[node].repeat(DOC_LEAF)[: len(docs)])
            terms = np.flatnonzero(self.levels[-1][node])
            scores = (self.has[items][:, terms] * self.weights[terms]) @ docs[np.ix_(rows, terms)].T.astype(np.float64)
            item, row = np.nonzero(scores >= self.floors[items][:, None])
            self.found.append((items[item], scores[item, row], ids[rows[row]]))
        self._settle()

    def _settle(self) -> None:
        """Keeps each item's k best documents and raises the floors."""
        item, score, ids = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((ids, -score, item))
        item, score, ids = item[order], score[order], ids[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.floors[item[last]] = np.maximum(self.floors[item[last]], score[last])
        self.found = [(item[rank < self.k], score[rank < self.k], ids[rank < self.k])]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, score, id), with the items numbered as they were given."""
        item, score, ids = self.found[0]
        return self.order[item], score, ids


def _best_of_part(vectors: DataFrame, has: np.ndarray, weights: np.ndarray, k: int, floors: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(item, doc_id, score): the k best documents of each task's rows that reach the floors."""
    shared = vectors.sparkSession.sparkContext.broadcast((has, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ItemTree(shared.value[0], shared.value[1], k, shared.value[2])
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                # A common length of documents counts as 100; half of the length's effect is left out.
                m = 50 + (50 * part.column("n").to_numpy() * n_docs) // n_terms
                row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                tf = part.column("tf").flatten().to_numpy().astype(np.int64)
                docs = np.zeros((len(part), len(shared.value[1])), dtype=np.float32)
                docs[row, part.column("terms").flatten().to_numpy()] = (1_000_000_000 * tf) // (1000 * tf + 20 * m[row])
                items.search(docs, part.column("doc_id").to_numpy())
        item, score, ids = items.result()
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids), pa.array(score.astype(np.int64))], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents (doc_id, text) that score highest for each item (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z. Rare terms weigh more,
    repeated ones count less each time, and long documents' terms count less. Documents without a
    common term are left out, so an item may have fewer than k, or none. Equal scores go by
    doc_id. Documents need an id; of equal ids each row counts. Items with the same id are one.
    """
    spark, tables = docs.sparkSession, StageTables(docs.sparkSession)
    items = items.select(F.col("item_id").alias("id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    results = []
    for block in range(blocks):
        ids, terms, has = item_terms(items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        vectors = tables.store(term_vectors(docs, terms))
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_terms or not len(terms):
            continue
        # One row per term of this block of items.
        df = np.zeros(len(terms))
        counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toPandas()
        df[counted.term] = counted.df
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
        best = lambda rows, floors: _best_of_part(rows, has, weights, k, floors, n_docs, n_terms)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # The k-th best score in a sixteenth of the documents is a floor for all of them.
        some = ranked(best(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0), np.zeros(len(has)))).where(F.col("rank") == k).toPandas()
        floors = np.zeros(len(has))
        floors[some.item] = some.score
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(ids), dtype=np.int32)), "item_id": ids}))
        results.append(ranked(best(vectors, floors)).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"item_id {items.schema['id'].dataType.simpleString()}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
