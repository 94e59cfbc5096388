"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.llm.tokenizers_json import encoder


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8) and n_tokens (long).

    ``tokenizer`` is the path of a tokenizer JSON file on every machine.  Counts
    equal the tokenizers library's without added special tokens; strings of
    special tokens inside a text count as that library counts them.  A null
    text counts as empty, ids may be null or repeat, other columns are ignored.
    Texts are read once, where they lie: nothing is shuffled.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    schema = T.StructType(
        [T.StructField(id_col, rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = encoder(tokenizer).counts(b.column(2))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(n, pa.int64())], names=schema.names)

    return rows.mapInArrow(count, schema)
