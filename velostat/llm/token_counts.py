"""Token counts of whole texts: Arrow batches go to the workers, and only lengths come back."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.encoding import token_lengths

BATCH_BYTES = 1 << 21


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read. Texts are encoded
    in batches of about equal numbers of bytes, and long ones are cut where a cut cannot change a token. A null
    text counts as empty: no bytes, no tokens. Other columns of the input are left out, so their
    names cannot clash; repeated rows give repeated results.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = batch.column(2), batch.column(1).to_numpy().cumsum() // BATCH_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
            counts = [n for a, b in pairwise(cuts) for n in token_lengths(tokenizer, texts[a:b].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(lengths, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
