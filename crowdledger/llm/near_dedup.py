"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Documents with equal sets are one node from the
start, so groups of copies cost one node each. Per node, 160 minima give 32 band keys and,
with two low bits of each minimum, a signature of five longs. Nodes that share a band key
are candidates; the signatures' bit counts, corrected for chance agreement, drop the
unlikely ones, and full shingle sets decide the rest. Groups are connected components.

Within a band key every node is first compared with one hub only, the node that shares most
keys with others. What these links leave apart is then compared across components. Before
that, nodes go that cannot reach the limit with any node of another component: too few of
their shingles, or of their differences from the hub, occur there. So no link between two
groups is missed, and most of a large group of near copies is never expanded into pairs. Nodes
that share their edits but stay below the limit still are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.components import components
from crowdledger.llm.text_arrays import lower_ascii, mix, sequence_hashes, span_hashes, text_slices, word_spans
from crowdledger.stage_tables import StageTables

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
BITS = 2
# Standard errors of the signature's estimate by which a candidate may fall below the limit.
SLACK = 5.0
# Times that nodes without a possible partner are taken out; each makes others' shingles rarer.
PRUNINGS = 2

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1001, MINIMA + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct shingle hashes behind each other, and where each text's begin.
    A text with fewer words than a shingle has its whole word sequence as the only one."""
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    begin = np.arange(max(0, len(words) - SHINGLE_WORDS + 1))
    full = sequence_hashes(words, begin, begin + SHINGLE_WORDS)
    tiny = dict(zip(short.tolist(), sequence_hashes(words, first[short], first[short + 1])))
    sets = [np.unique(full[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else np.array([tiny[k]] if k in tiny else [], dtype=np.uint64) for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()))]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set keys, band keys and packed low bits of non-empty shingle sets."""
    keys = mix(np.add.reduceat(mix(shingles), bounds[:-1]) + np.diff(bounds).astype(np.uint64))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(keys), MINIMA), dtype=np.uint64)
    buffer = np.empty_like(values)
    for k in range(MINIMA):
        np.multiply(values, _FACTORS[k], out=buffer)
        np.add(buffer, _SHIFTS[k], out=buffer)
        minima[:, k] = np.minimum.reduceat(buffer, bounds[:-1])
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(keys), 1))
    for row in range(ROWS):
        bands = mix(bands + minima[:, row::ROWS])
    low = (mix(minima + np.uint64(1)) & np.uint64(3)).reshape(len(keys), MINIMA // 32, 32)
    packed = np.bitwise_or.reduce(low << (np.arange(32, dtype=np.uint64) * np.uint64(BITS)), axis=2)
    return keys, bands, packed


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1).view(np.int64)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(2)):
            shingles, bounds = shingle_sets(data, offsets)
            count = np.diff(bounds)
            filled = np.flatnonzero(count)
            keys, bands, packed = signatures(shingles, np.append(bounds[:-1][filled], len(shingles))) if len(filled) else (np.empty(0, np.uint64), np.empty((0, BANDS), np.uint64), np.empty((0, MINIMA // 32), np.uint64))
            at = np.full(end - row, -1)
            at[filled] = np.arange(len(filled))
            at = pa.array(at, mask=at < 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:end], batch.column(1)[row:end], pa.array(count), pa.array(keys.view(np.int64)).take(at), _lists(bands).take(at), _lists(packed).take(at)],
                names=["id", "text_key", "n_shingles", "node", "bands", "bits"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64)))], names=["node", "shingles"])


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity from two signatures: the share of equal bit groups, less chance."""
    differing = None
    for k in range(MINIMA // 32):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        groups = F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        differing = groups if differing is None else differing + groups
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _several_components(placed: DataFrame) -> DataFrame:
    """Rows of the band keys that hold several components, with each key's smallest set size as least."""
    keys = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
    return placed.join(keys.where("low < high").select("band", "least"), "band")


def _linkable(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of the nodes that can still have a link into another component.

    common is the number of a node's shingles that other components hold too. A link to a
    set of m shingles needs percent / (100 + percent) * (n + m) of them, and m is at least
    the key's smallest size and percent / 100 * n. Shingles are told apart by 32 bits here,
    which can only raise common.
    """
    contents = apart.select("node", "component").distinct().join(sets, "node").select("node", "component", F.explode("shingles").alias("shingle")).withColumn("shingle", F.shiftright("shingle", 32).cast("int"))
    foreign = contents.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    common = contents.join(foreign, "shingle").groupBy("node").agg(F.count("*").alias("common"))
    needed = percent * F.greatest(100 * (F.col("n") + F.col("least")), (100 + percent) * F.col("n"))
    return apart.select("band", "node", "n", "component", "least").join(common, "node").where(100 * (100 + percent) * F.col("common") >= needed).drop("least")


def _hub_differences(apart: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that only one of a node and its key's hub has, one per row; differing is their number."""
    either = F.array_union(F.array_except("x.shingles", "y.shingles"), F.array_except("y.shingles", "x.shingles"))
    return (
        apart.join(hubs, "band").select("node", "hub", "component").distinct().alias("p")
        .join(sets.alias("x"), F.col("p.node") == F.col("x.node")).join(sets.alias("y"), F.col("p.hub") == F.col("y.node"))
        .select("p.node", "p.hub", "p.component", F.size("y.shingles").alias("hub_n"), either.alias("either"))
        .select("node", "hub", "component", "hub_n", F.size("either").alias("differing"), F.explode("either").alias("shingle"))
    )


def _past_hub(apart: DataFrame, hubs: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """Rows of the nodes that can have a link past their key's hub.

    Of two linked nodes x and y in different components, one, say x, is not linked to the hub h.
    So x differs from h in more than r * (|x| + |h|) shingles, with r = (100 - percent) /
    (100 + percent), and from y in r * (|x| + |y|) at most. Then y shares with x more than
    half of (y's differences from h) + r * (|h| - |y|). Nodes with so many differences that
    other components hold too are close. Of the hub's component, only these are kept.

    outside: not in the hub's component; differing, shared: the node's differences from the
    hub, and how many of them other components hold.
    """
    foreign = differences.groupBy("hub", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub", "shingle")
    shared = differences.join(foreign, ["hub", "shingle"]).groupBy("node", "hub").agg(F.first("hub_n").alias("hub_n"), F.first("differing").alias("differing"), F.count("*").alias("shared"))
    close = (100 + percent) * (2 * F.col("shared") - F.col("differing")) > (100 - percent) * (F.col("hub_n") - F.col("n"))
    outside = F.col("component") != F.col("hub_component")
    return apart.join(hubs, "band").join(shared, ["node", "hub"]).withColumn("outside", outside).withColumn("close", close).where("outside OR close")


def near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Per row: id_col, text_key, n_shingles, component_id (the smallest id of its group),
    kept (id_col = component_id) and chosen (exactly one id and text of each group). Null
    texts and texts without words have no shingles and form groups of their own. Equal rows
    with the same id cannot be told apart and are all kept or chosen together; a group of
    null ids only has a null component_id.
    """
    lasting, steps = StageTables(docs.sparkSession), StageTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = lasting.store(texts.mapInArrow(_features, f"id {id_type}, text_key long, n_shingles long, node long, bands array<long>, bits array<long>"))
    nodes = lasting.store(
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )

    banded = nodes.select("node", "n", F.explode("bands").alias("band"))
    members = steps.store(
        banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")
        .groupBy("node").agg(F.first("n").alias("n"), F.sum("size").alias("weight"), F.collect_list("band").alias("bands"))
        .select("node", "n", "weight", F.explode("bands").alias("band"))
    )
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub")).select("band", F.col("hub.node").alias("hub"))

    limit = percent / 100
    equal = limit + (1 - limit) * 2.0**-BITS
    least = limit - SLACK * math.sqrt(equal * (1 - equal) / MINIMA) / (1 - 2.0**-BITS)
    facts = nodes.select("node", "n", "bits")

    def side(name: str) -> DataFrame:
        return facts.select(*[F.col(c).alias(f"{name}_{c}" if c != "node" else name) for c in facts.columns])

    likely = (estimated_similarity("a_bits", "b_bits") >= least) & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    stars = steps.store(
        members.join(hubs, "band").where("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
        .join(side("a"), "a").join(side("b"), "b").where(likely).select("a", "b")
    )

    # Shingle sets of the nodes that any comparison can touch, from one text of each.
    compared = members.select("node").distinct().join(nodes.select("node", F.xxhash64("first.id", "first.text_key").alias("row_key")), "node")
    sets = steps.store(
        texts.select(F.xxhash64("id", "text_key").alias("row_key"), "text").join(compared, "row_key").dropDuplicates(["row_key"])
        .select("node", "text").mapInArrow(_sets, "node long, shingles array<long>")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("x.shingles", "y.shingles"))
        return (
            pairs.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .where(100 * common >= percent * (F.size("x.shingles") + F.size("y.shingles") - common)).select("a", "b")
        )

    links = steps.store(confirmed(stars))
    groups = lasting.store(components(links))

    placed = members.join(groups, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    apart = steps.store(_several_components(placed))
    for _ in range(PRUNINGS):
        apart = steps.store(_several_components(_linkable(apart, sets, percent)))

    hubs = hubs.join(groups.withColumnRenamed("node", "hub"), "hub", "left").select("band", "hub", F.coalesce("component", "hub").alias("hub_component"))
    differences = steps.store(_hub_differences(apart, hubs, sets))
    apart = steps.store(_past_hub(apart, hubs, differences, percent).join(nodes.select("node", "bits"), "node"))

    # Members outside the hub's component, against close ones of other components.
    columns = ("node", "component", "n", "bits", "common", "differing", "shared")
    a = apart.where("outside").select("band", *[F.col(c).alias(f"a_{c}") for c in columns])
    b = apart.where("close").select("band", *[F.col(c).alias(f"b_{c}") for c in columns])
    sizes = F.col("a_n") + F.col("b_n")
    enough = ((100 + percent) * F.least("a_common", "b_common") >= percent * sizes) & (
        (100 + percent) * (F.col("a_differing") + F.col("b_differing") - 2 * F.least("a_shared", "b_shared")) <= (100 - percent) * sizes
    )
    across = steps.store(
        a.join(b, (a.band == b.band) & (F.col("a_component") != F.col("b_component")) & enough & likely)
        .select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    if not across.isEmpty():
        groups = lasting.store(components(links.union(confirmed(across))))
    steps.remove()

    joined = nodes.select("node", "first").join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    heads = joined.groupBy("component").agg(F.min("first").alias("head"))
    heads = joined.join(heads, "component").select("node", "head")
    same = F.col("id").eqNullSafe(F.col("head.id"))
    return (
        rows.drop("bands", "bits").join(heads, "node", "left")
        .select(
            F.col("id").alias(id_col), "text_key", "n_shingles",
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
            (F.col("node").isNull() | same).alias("kept"),
            (F.col("node").isNull() | (same & (F.col("text_key") == F.col("head.text_key")))).alias("chosen"),
        )
    )
