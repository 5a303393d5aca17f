"""Incremental removal of lines that many documents share.

A ``LineStore`` keeps, in a folder, which documents hold which line. Documents can be added
and removed at any time, so every removal of lines is reversible. Each change writes a new
numbered step:

* ``references``: one row per added document and distinct line in it;
* ``counts``: for each line that the step touched, how many documents now hold it and the
  largest id among them. The latest step's row counts;
* ``filters``: per shard of the lines, a cuckoo filter with exactly the lines that enough
  documents hold. A change adds the lines that reach the limit and takes out those that
  fall below it;
* ``removed``: ids of removed documents.

``clean`` asks the filters about a text's lines. Most lines are ruled out there, and only the
others are looked up in the exact counts. Lines are known by two 64-bit hashes.

A step is complete once its filters are written, which happens last. A change that was
stopped leaves no trace: the next one writes the same step again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdledger.llm.cuckoo import CuckooFilter
from crowdledger.llm.text_arrays import covered, is_space, lower_ascii, mix, sequence_hashes, span_hashes, text_column, text_slices

KEY = ["key", "key2"]
FILTER = "shard int, held long, slots binary, overflow binary"
_SECOND_CODES = mix(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, without line feeds, and the row of each. Every text has at least one."""
    breaks = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines have a key of ``least_chars`` characters or more, and these keys' two hashes.
    A line's key is the line without outer white space and with A-Z as a-z."""
    solid = np.flatnonzero(~is_space(data))
    before = np.searchsorted(solid, ends)
    filled = np.flatnonzero(np.searchsorted(solid, starts) < before)
    begin, end = solid[np.searchsorted(solid, starts[filled])], solid[before[filled] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[end] - chars[begin] >= least_chars
    lower = lower_ascii(data)
    return filled[long], span_hashes(lower, begin[long], end[long]), sequence_hashes(_SECOND_CODES[lower], begin[long], end[long])


class LineStore:
    """The lines of a changing set of documents, in ``folder``.

    A line counts if its key has ``least_chars`` characters or more, and is repeated if
    ``least_docs`` documents or more hold it. ``shards`` divides the lines; each shard's filter
    must fit in a task's memory, at about 2.5 bytes for each repeated line. All three must
    stay the same for a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, least_docs: int = 3, least_chars: int = 20, shards: int = 64):
        self._spark, self._folder = spark, folder
        self._least_docs, self._least_chars, self._shards = least_docs, least_chars, shards

    def _last_step(self) -> int:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        files = path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        step = 0
        while files.exists(self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/filters/step={step + 1}/_SUCCESS")):
            step += 1
        return step

    def _write(self, table: str, step: int, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/{table}/step={step}"
        rows.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _read(self, table: str, schema: str, step: int) -> DataFrame:
        """The rows of all steps up to ``step``, with their step."""
        parts = [f"{self._folder}/{table}/step={n}" for n in range(1, step + 1)]
        if not parts:
            return self._spark.createDataFrame([], f"{schema}, step int")
        return self._spark.read.schema(f"{schema}, step int").option("basePath", f"{self._folder}/{table}").parquet(*parts)

    def _references(self, step: int) -> DataFrame:
        """(key, key2, doc_id) of the documents that are in the store after ``step``."""
        rows = self._read("references", "key long, key2 long, doc_id long", step)
        gone = self._read("removed", "doc_id long", step).groupBy("doc_id").agg(F.max("step").alias("_gone"))
        return rows.join(gone, "doc_id", "left").where("_gone IS NULL OR step > _gone").drop("_gone", "step")

    def _counts(self, step: int) -> DataFrame:
        """(key, key2, n, largest) of every line after ``step``."""
        rows = self._read("counts", "key long, key2 long, n long, largest long", step)
        if step <= 1:
            return rows.drop("step")
        latest = rows.groupBy(*KEY).agg(F.max(F.struct("step", "n", "largest")).alias("_last"))
        return latest.select(*KEY, "_last.n", "_last.largest")

    def _shard(self) -> Column:
        return F.pmod(F.col("key2"), F.lit(self._shards)).cast("int").alias("shard")

    def _lines(self, docs: DataFrame, columns: list[str], schema: str) -> DataFrame:
        """``columns`` of ``docs`` (doc_id, text) with the keys of each text's lines."""
        least_chars = self._least_chars

        def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column("text")):
                    starts, ends, row = split_lines(data, offsets)
                    long, key, key2 = line_keys(data, starts, ends, least_chars)
                    # A line that a document or, without documents, a slice repeats is named once.
                    owner = row[long].astype(np.uint64) if columns else np.zeros(len(long), dtype=np.uint64)
                    once = np.unique(mix(key ^ mix(owner + np.uint64(1))), return_index=True)[1]
                    kept = [batch.column(c).slice(first, end - first).take(pa.array(row[long][once])) for c in columns]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(key[once].view(np.int64)), pa.array(key2[once].view(np.int64))], names=[*columns, *KEY])

        return docs.mapInArrow(lines, f"{schema}key long, key2 long")

    def _store_step(self, step: int, changed: DataFrame) -> None:
        """Writes the new counts of ``changed`` lines (key, key2, n, largest, and n_before), then the filters."""
        changed = self._write("counts", step, changed)
        passed = lambda n: F.col(n) >= self._least_docs
        moves = changed.where(passed("n") != passed("n_before")).select(self._shard(), "key", passed("n").alias("adds"))
        filters = self._filters(step - 1)
        grown = moves.where("adds").groupBy("shard").agg(F.count("*").alias("more"))
        need = filters.select("shard", "held", F.octet_length("slots").alias("size")).join(grown, "shard", "full")
        # A filter that would get too full is filled anew from the exact counts.
        full = need.where(F.coalesce("held", F.lit(0)) + F.col("more") > F.coalesce("size", F.lit(0)) / 2 * 0.85).select("shard")
        every = self._counts(step).where(passed("n")).select(self._shard(), "key", F.lit(True).alias("adds"))
        anew = every.join(full, "shard", "left_semi")
        steady = moves.join(full, "shard", "left_anti")
        old = filters.join(full, "shard", "left_anti")

        def update(moved: pa.Table, stored: pa.Table) -> pa.Table:
            keys, adds = moved["key"].to_numpy().view(np.uint64), moved["adds"].to_numpy().astype(bool)
            if stored.num_rows:
                row = stored.to_pylist()[0]
                shard, held, current = row["shard"], row["held"], CuckooFilter.from_bytes(row["slots"], row["overflow"])
            else:
                # Half as much again leaves room for later steps.
                shard, held, current = moved["shard"][0].as_py(), 0, CuckooFilter.sized(len(keys) * 3 // 2)
            current.remove(keys[~adds])
            current.add(keys[adds])
            held += int(adds.sum()) - int((~adds).sum())
            return pa.table({"shard": pa.array([shard], pa.int32()), "held": [held], "slots": pa.array([current.slots.tobytes()], pa.binary()), "overflow": pa.array([current.overflow.tobytes()], pa.binary())})

        self._write("filters", step, anew.union(steady).groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(update, FILTER))

    def _filters(self, step: int) -> DataFrame:
        return self._spark.read.schema(FILTER).parquet(f"{self._folder}/filters/step={step}") if step else self._spark.createDataFrame([], FILTER)

    def add(self, docs: DataFrame) -> None:
        """Adds documents (doc_id, text). Those whose id is in the store already are left out:
        remove them first to replace their text. Rows with the same id are one document;
        rows without an id are left out."""
        last = self._last_step()
        known = self._references(last).select("doc_id").distinct() if last else None
        docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
        new = docs.join(known, "doc_id", "left_anti") if last else docs
        references = self._write("references", last + 1, self._lines(new, ["doc_id"], "doc_id long, ").distinct())
        self._write("removed", last + 1, self._spark.createDataFrame([], "doc_id long"))
        more = references.groupBy(*KEY).agg(F.count("*").alias("more"), F.max("doc_id").alias("newest"))
        before = self._counts(last)
        changed = more.join(before, KEY, "left") if last else more.withColumns({"n": F.lit(0), "largest": F.lit(None).cast("long")})
        old = F.coalesce("n", F.lit(0)).cast("long")
        self._store_step(last + 1, changed.select(*KEY, (old + F.col("more")).alias("n"), F.greatest("largest", "newest").alias("largest"), old.alias("n_before")))

    def remove(self, ids: DataFrame) -> None:
        """Removes the documents with these ids (doc_id). Ids that are not in the store do nothing."""
        last = self._last_step()
        present = self._references(last)
        gone = ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
        touched = present.join(gone, "doc_id", "left_semi").select(*KEY).distinct()
        self._write("references", last + 1, self._spark.createDataFrame([], "key long, key2 long, doc_id long"))
        self._write("removed", last + 1, gone)
        left = self._references(last + 1).groupBy(*KEY).agg(F.count("*").alias("left"), F.max("doc_id").alias("largest_left"))
        changed = touched.join(self._counts(last), KEY).join(left, KEY, "left")
        self._store_step(last + 1, changed.select(*KEY, F.coalesce("left", F.lit(0)).cast("long").alias("n"), F.col("largest_left").alias("largest"), F.col("n").alias("n_before")))

    def repeated(self, docs: DataFrame) -> DataFrame:
        """(key, key2, n, largest) of the repeated lines that occur in ``docs``."""
        last = self._last_step()

        def test(asked: pa.Table, stored: pa.Table) -> pa.Table:
            if not (asked.num_rows and stored.num_rows):
                return asked.select(KEY).slice(0, 0)
            row = stored.to_pylist()[0]
            return asked.select(KEY).filter(pa.array(CuckooFilter.from_bytes(row["slots"], row["overflow"]).contains(asked["key"].to_numpy().view(np.uint64))))

        asked = self._lines(docs, [], "").select(self._shard(), *KEY)
        maybe = asked.groupBy("shard").cogroup(self._filters(last).groupBy("shard")).applyInArrow(test, "key long, key2 long").distinct()
        return self._counts(last).where(F.col("n") >= self._least_docs).join(maybe, KEY, "left_semi")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that are repeated in the store, unless the document has the
        largest id of those that hold the line.

        n_lines counts a text's lines and n_dropped those taken out; input columns with these names are
        replaced. What is left stays joined by line feeds. A null text is one empty line and stays
        null. Documents without an id keep all lines.
        """
        least_chars = self._least_chars
        docs = docs.drop("n_lines", "n_dropped")
        held = self._lines(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), ["doc_id"], "doc_id long, ")
        drops = held.join(self.repeated(docs), KEY).where("doc_id <> largest").groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
        # Columns go by their place, whatever their names are.
        text = docs.columns.index("text")
        places = [f"c{i}" for i in range(len(docs.columns))]

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column(text)):
                    part = batch.slice(first, end - first)
                    starts, ends, row = split_lines(data, offsets)
                    long, key, _ = line_keys(data, starts, ends, least_chars)
                    drops = part.column("drops")
                    bad = drops.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                    owner = np.repeat(np.arange(len(part), dtype=np.uint64), drops.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                    dropped = np.zeros(len(starts), dtype=bool)
                    dropped[long] = np.isin(mix(key ^ mix(row[long].astype(np.uint64))), mix(bad ^ mix(owner)))
                    kept = np.flatnonzero(~dropped)
                    # A line that stays keeps its line feed unless it is now its text's last one.
                    followed = np.append(row[kept][1:] == row[kept][:-1], False)[: len(kept)]
                    stay = covered(starts[kept], ends[kept] + followed, len(data))
                    texts = text_column(data[stay], np.concatenate([[0], np.cumsum(stay)])[offsets])
                    texts = pa.compute.if_else(part.column(text).is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())
                    sums = [np.bincount(row, minlength=len(part)), np.bincount(row[dropped], minlength=len(part))]
                    columns = [texts if i == text else part.column(i) for i in range(len(places))]
                    yield pa.RecordBatch.from_arrays([*columns, *[pa.array(x.astype(np.int64)) for x in sums]], names=[*places, "n_lines", "n_dropped"])

        joined = docs.alias("docs").join(drops.alias("drops"), F.col("docs.doc_id") == F.col("drops.doc_id"), "left")
        kinds = ", ".join(f"{place} {field.dataType.simpleString()}" for place, field in zip(places, docs.schema))
        result = joined.select(*[F.col(f"docs.`{c}`").alias(place) for place, c in zip(places, docs.columns)], "drops.drops").mapInArrow(cut, f"{kinds}, n_lines long, n_dropped long")
        return result.select(*[F.col(place).alias(c) for place, c in zip(places, docs.columns)], "n_lines", "n_dropped")
