"""How much memory a chunk of texts needs when it is split into contexts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from crowdledger.llm.suffix_tree import places, read_chunk


def test_a_chunk_needs_little_more_than_its_contexts(words):
    # Texts of invented words.
    texts = [" ".join(words(400, seed=k)) for k in range(50)] * 20
    table, size = pa.table({"_text": texts}), sum(map(len, texts))
    read_chunk(table.slice(0, 1))
    tracemalloc.start()
    turned = read_chunk(table)[2]
    grams, place = places(turned)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(grams[place], turned) and np.all(grams[1:] > grams[:-1])
    # A context takes 8 bytes; splitting and sorting all of them at once takes more than 60.
    assert peak < 40 * size + 20_000_000
