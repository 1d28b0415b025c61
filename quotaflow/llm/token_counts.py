"""Token counts of whole texts, returning lengths only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.encoding import balanced_slices, encoder


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """Per document its id, UTF-8 bytes and tokens.

    ``model`` is the text of a ``tokenizers`` JSON file. A null text is empty
    and has no tokens; repeated rows and null ids are counted like others;
    other columns are ignored. Nothing is shuffled: a task reads its rows in
    batches of about equal bytes, and long texts are encoded piece by piece.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(model.value)
        for batch in batches:
            for part in balanced_slices(batch):
                counts = pa.array(counter.counts(part.column("text")), pa.int64())
                yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
