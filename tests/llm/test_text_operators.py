"""Corpus operators on made-up rows, against direct computations."""

import os
import re
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crowdledger.llm.mixing import mix_sources
from crowdledger.llm.packing import pack, token_pieces
from crowdledger.llm.substring_dedup import cut_repeated_passages
from crowdledger.llm.token_counts import with_token_counts

ODD = [None, "", " \n", "one", "x <|endoftext|>  y", "don't  STOP,\n\nÉté 12  a"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s%d" % (i % 3) if i % 7 else None) for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_repeated_passages_match_counting_all_windows(spark, words):
    passage = words(60, 1)
    texts = ODD + [" ".join(words(50 + k, 2 + k) + passage[k : k + 40] + words(20, 99 + k)) for k in range(12)]
    found = {r.doc_id: r for r in cut_repeated_passages(table(spark, texts)).collect()}
    split = [(t or "").split() if t and t.isascii() else (t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for k, w in enumerate(split):
        removed = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (found[k].n_words, found[k].n_removed) == (len(w), len(removed))
        if texts[k] and texts[k].isascii():
            assert found[k].text.split() == [x for i, x in enumerate(w) if i not in removed]
    assert found[0].text is None and cut_repeated_passages(table(spark, ["x"]).limit(0)).count() == 0


def test_passages_leave_other_columns_alone(spark, words):
    # Names that the operator uses itself.
    docs = table(spark, [" ".join(words(40, 1)), " ".join(words(40, 1)), None])
    docs = docs.selectExpr("doc_id AS _chunk", "text", "source AS _text", "1 AS c1", "2 AS n_words", "map(1, 2) AS range")
    found = cut_repeated_passages(docs).orderBy("_chunk")
    assert found.columns == ["_chunk", "text", "_text", "c1", "range", "n_words", "n_removed"]
    assert [tuple(r) for r in found.collect()] == [
        (0, "", None, 1, {1: 2}, 40, 40), (1, "", "s1", 1, {1: 2}, 40, 40), (2, None, "s2", 1, {1: 2}, 0, 0),
    ]


@pytest.fixture()
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    return folder or pytest.skip("TOKENIZER_DIR is not set")


def test_token_counts_match_the_tokenizer(spark, words, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ODD + [" ".join(words(80, 4)).capitalize() + "!?"]
    found = {r.doc_id: r.n_tokens for r in with_token_counts(table(spark, texts), path).collect()}
    assert found == {i: len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_pieces_hold_every_token(spark, words, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["Ünï 中文 " * 9, *[" ".join(words(40 * k, k)) for k in range(1, 9)]]
    pieces = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 64):
            part = ids[at : at + 64]
            pieces.append((i, at // 64, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    found = token_pieces(table(spark, texts), path, size=64)
    assert sorted(tuple(r) for r in found.collect()) == pieces and len(pieces) > 2 * len(texts)


def test_packing_leaves_no_gap_where_none_is_needed(spark):
    # Lengths that leave no gap: thirds, halves and remainders of 60 places.
    lengths = [20, 40] * 60 + [30] * 40 + [17, 43] * 30 + [60] * 5
    rows = spark.createDataFrame([(i, n, "s", -1, "c") for i, n in enumerate(lengths)], "id int, length long, settled string, offset int, c0 string")
    # Small blocks exchange their rests; a single one finds the best result here.
    for tasks, block_rows in ((3, 7), (1, 1000)):
        packed = pack(rows.coalesce(1).repartition(tasks), size=60, block_rows=block_rows)
        assert packed.columns == ["id", "length", "settled", "c0", "sequence_id", "offset"]
        found = packed.collect()
        assert sorted((r.id, r.length, r.settled, r.c0) for r in found) == [(i, n, "s", "c") for i, n in enumerate(lengths)]
        used = {(r.sequence_id, r.offset + k) for r in found for k in range(r.length)}
        assert len(used) == sum(lengths) and max(place for _, place in used) < 60
    assert len({r.sequence_id for r in found}) == sum(lengths) // 60
    assert pack(rows.limit(0), size=60).count() == 0


def test_packing_fills_sequences_without_gaps(spark, words, tokenizers_dir):
    texts = ODD + [" ".join(words(5 + 9 * k, k)) for k in range(40)]
    rows = pack(token_pieces(table(spark, texts), os.path.join(tokenizers_dir, "word_bpe_49k.json"), size=256), size=256).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256


def test_mix_meets_its_targets(spark, words):
    rows = mix_sources(table(spark, ODD + [" ".join(words(3 + k % 20, k)) for k in range(300)]), weights=[5, 2, 1]).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 23
        assert max(r.copies for r in own) <= 2


def shared_out(sizes, weights, share, most):
    """Targets by raising one source's excess at a time; ``sizes`` in order of the sources."""
    targets, left, capped = {}, share * sum(sizes), set()
    while len(capped) < len(sizes):
        open_weight = sum(weights[i % 3] for i in range(len(sizes)) if i not in capped)
        targets |= {i: left * weights[i % 3] / open_weight for i in range(len(sizes)) if i not in capped}
        over = [i for i in range(len(sizes)) if i not in capped and targets[i] > most * sizes[i]]
        if not over:
            break
        capped.add(over[0])
        targets[over[0]] = most * sizes[over[0]]
        left -= most * sizes[over[0]]
    return targets


def test_mix_targets_and_sizes_match_a_loop(spark, words):
    docs = table(spark, ODD + [" ".join(words(3 + k % 20, k)) for k in range(300)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 5 == 0, "S").when(F.col("doc_id") % 31 == 0, "").otherwise(F.col("source")))
    docs = docs.withColumn("target", F.lit("x")).withColumn("_random", F.lit("y"))
    texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    sizes = Counter()
    for source, n in texts.values():
        sizes[source] += n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out([sizes[s] for s in order], [5, 2, 1], 1.5, 2)
    mixed = mix_sources(docs, weights=[5, 2, 1])
    rows = mixed.collect()
    assert {r.doc_id: (r.source, r["size"]) for r in rows} == texts and len(rows) == len(texts)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[order.index(r.source)])
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mix_sources(docs.repartition(5), weights=[5, 2, 1]).collect())
