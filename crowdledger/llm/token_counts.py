"""Token counts of whole texts without building their token ids.

Each slice of texts becomes a bag of distinct pre-tokens. Only those the worker has not
met before go through the tokenizer; the piece counts are then joined to the texts'
pre-token occurrences and summed per text. The job is one map over the table: nothing is
shuffled, and a lost task only repeats its own part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.llm.text_arrays import text_slices
from crowdledger.llm.tokens import count_tokens, piece_table


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, n_bytes and n_tokens of every row. A null or empty text has 0 of both.
    Repeated rows and null ids stay as they are; other columns are not read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_path, spaces=True)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(np.diff(offsets)), pa.array(count_tokens(table, data, offsets))],
                    names=["id", "n_bytes", "n_tokens"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
        .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
        .withColumnRenamed("id", id_col)
    )
