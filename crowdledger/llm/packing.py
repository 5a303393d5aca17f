"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; all others stay whole. Blocks of pieces are
packed in parallel by best-fit decreasing. Dual-feasible functions give a lower bound on
the number of sequences a block needs: a block that reaches it is done, but for its
emptiest sequence. What is left, and the unfilled sequences of blocks above their bound,
is dealt out anew and packed again, so blocks exchange documents until little remains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import text_slices
from crowdledger.llm.tokens import piece_table, token_ids
from crowdledger.session import checkpoint_dir

# Pieces that one task packs at a time.
BLOCK_ROWS = 200_000
MAX_ROUNDS = 6


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every document's token ids and ``end_id``, cut every ``size`` ids: the pieces' id, number,
    start, length and checksum. A null text counts as empty and is one piece of length 1."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_path, spaces=False)
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                rows = []
                for k, ids in enumerate(token_ids(table, data, offsets)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(row + k, at // size, at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size])) for at in range(0, len(ids), size)]
                source, piece, start, length, crc = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
        .withColumnRenamed("id", id_col)
    )


def sequences_needed(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that hold ``lengths``, from two families of
    dual-feasible functions over all their parameters worth trying."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    total = np.arange(size + 1) * count
    number, weight = np.cumsum(count), np.cumsum(total)
    # Lengths above size - e count as a whole sequence, those below e as nothing.
    e = np.arange(0, size // 2 + 1)
    middle = weight[size - e] - np.where(e > 0, weight[e - 1], 0)
    best = int(np.max(-(-((number[-1] - number[size - e]) * size + middle) // size)))
    # Lengths rounded down to k-ths of a sequence, unless (k + 1) times the length is even.
    x = np.arange(size + 1)
    for k in range(1, 21):
        whole = (k + 1) * x % size == 0
        value = np.where(whole, x * k, (k + 1) * x // size * size)
        best = max(best, -(-int((value * count).sum()) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's sequence and offset, and each sequence's free room."""
    where, offset, room = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set if some sequence has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            k = with_room[free].pop()
            if not with_room[free]:
                open_rooms ^= 1 << free
        else:
            free, k = size, len(room)
            room.append(size)
        where[i], offset[i] = k, size - free
        room[k] = free - n
        if free > n:
            with_room[free - n].append(k)
            open_rooms |= 1 << (free - n)
    return where, offset, np.array(room, dtype=np.int64)


def pack(pieces: DataFrame, size: int = 2048, block_rows: int = BLOCK_ROWS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``pieces`` with sequence_id and offset. Needs a column ``length`` from 1 to ``size``; all
    other columns pass through, but those called sequence_id or offset are replaced.
    An empty table gives an empty result."""
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    given = pieces.columns
    # Numbered names while packing, so that none clashes with the ones added here.
    pieces = pieces.toDF(*[f"c{k}" for k in range(len(given))])
    names, length = pieces.columns, f"c{given.index('length')}"
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def packer(step: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            base, used = (step << 56) + (TaskContext.get().partitionId() << 32), 0
            held, rows = [], 0

            def block() -> pa.RecordBatch:
                nonlocal used
                table = pa.Table.from_batches(held).combine_chunks()
                lengths = table[length].to_numpy()
                where, offset, room = best_fit(lengths, size)
                settled = room == 0
                if last or len(room) == sequences_needed(lengths, size):
                    settled[:] = True
                    settled[np.argmax(room)] = last or room.max() == 0
                found = table.append_column("sequence_id", pa.array(base + used + where)).append_column("offset", pa.array(offset))
                used += len(room)
                return found.append_column("settled", pa.array(settled[where])).combine_chunks().to_batches()[0]

            for batch in batches:
                if not batch.num_rows:
                    continue
                held.append(batch)
                rows += batch.num_rows
                if rows >= block_rows:
                    yield block()
                    held, rows = [], 0
            if held:
                yield block()

        return run

    done, step = [], 0
    while True:
        rows = pieces.count() if step else None
        blocks = math.ceil(rows / block_rows) if step else None
        if step:
            pieces = pieces.repartition(blocks) if rows else pieces
        last = step == max_rounds - 1 or (step > 0 and blocks <= 1)
        packed = pieces.mapInArrow(packer(step, last), f"{kinds}, sequence_id long, offset long, settled boolean").checkpoint()
        done.append(packed.where("settled").drop("settled"))
        if last:
            break
        pieces = packed.where(~F.col("settled")).select(*names)
        step += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.toDF(*given, "sequence_id", "offset")
