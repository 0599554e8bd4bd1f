"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.llm.encoding import encoder, spaced_words
from kosha.llm.words import chunks


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Tokens per text, as the byte-level tokenizer file ``tokenizer`` gives them.

    Texts reach Python in Arrow batches, are regrouped into batches of about equal bytes and
    cut at safe boundaries, so one long text is many small pieces of work. Only lengths come
    back. Texts are never truncated.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row per input row. A null text counts as empty: 0 bytes, 0 tokens.
    A null id stays null; repeated rows are each counted; other columns are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition)
        for batch in chunks(batches):
            pieces = spaced_words(batch.column("text"))
            _, lengths = known.lookup(pieces)
            total = np.concatenate([[0], np.cumsum(lengths)])[pieces.first]
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.record_batch([batch.column("doc_id"), size, pa.array(np.diff(total))], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
