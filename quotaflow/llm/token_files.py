"""Token ids in Arrow files of equal-length sequences.

A data file holds record batches of two fixed-size-list columns: ``ids`` and
``mask``, which is true where a token stands and false in the padding that
fills a file's last sequence. Any sequence can be read from a memory-mapped
file without copying. Beside it, an index file gives each document's place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.encoding import balanced_slices, encoder, with_end
from quotaflow.llm.workspace import file_system, shared_folder, stored

#: Sequences in one record batch.
BATCH_SEQUENCES = 512
FILES = "part int, path string, n_docs long, n_tokens long, id_type string"


def sequence_batch(ids: np.ndarray, used: int, length: int) -> pa.RecordBatch:
    """``ids``, whose size is a multiple of ``length``, as sequences; those
    from position ``used`` on are padding."""
    columns = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(c, length) for c in columns], ["ids", "mask"])


class SequenceWriter:
    """Writes a stream of ids as one data file."""

    def __init__(self, path: str, length: int, kind: type) -> None:
        system, path = file_system(path)
        system.create_dir(path.rpartition("/")[0])
        self.length, self.waiting, self.size, self.total = length, [], 0, 0
        empty = sequence_batch(np.zeros(0, kind), 0, length)
        self.kind, self.out = kind, system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.out, empty.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.size += len(ids)
        self.total += len(ids)
        full = BATCH_SEQUENCES * self.length
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            for i in range(0, len(ids) - full + 1, full):
                self.writer.write_batch(sequence_batch(ids[i : i + full], full, self.length))
            self.waiting = [ids[len(ids) // full * full :].copy()]
            self.size = len(self.waiting[0])

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self.writer.write_batch(sequence_batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids), self.length))
        self.writer.close()
        self.out.close()


class SequenceFile:
    """Random access to a data file."""

    def __init__(self, path: str) -> None:
        system, path = file_system(path)
        self.reader = pa.ipc.open_file(system.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.last: tuple[int, pa.RecordBatch] | None = None

    def batch(self, number: int) -> pa.RecordBatch:
        """One record batch; the last one is kept, as neighbours are often read in turn."""
        if self.last is None or self.last[0] != number:
            self.last = number, self.reader.get_batch(number)
        return self.last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch, row = self.batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, size: int) -> np.ndarray:
        """Ids from position ``start`` on, across sequences."""
        span, parts = BATCH_SEQUENCES * self.length, []
        while size > 0:
            flat = self.batch(start // span)["ids"].flatten().to_numpy()
            parts.append(flat[start % span : start % span + size])
            start, size = start + len(parts[-1]), size - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint32), *parts])


def write_token_files(docs: DataFrame, model: str, end_id: int, length: int = 2048, folder: str | None = None) -> DataFrame:
    """Write the documents in ascending order of ``doc_id``, one data and one
    index file per range of ids, and return the list of data files.

    Each document is followed by ``end_id``. A null text is empty, null ids
    come first, and rows with equal ids are ordered by their text's hash. Ids
    are whole numbers or strings; other columns are ignored.
    Files have names of their own, so a repeated task leaves the listed ones
    whole. Only the list of files is kept in one place.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "tokens")
    model = spark.sparkContext.broadcast(model)
    spark_type = "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "long"
    id_type = {"string": pa.string(), "long": pa.int64()}[spark_type]
    index_schema = pa.schema({"doc_id": id_type, "start": pa.int64(), "n_tokens": pa.int64()})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(model.value), TaskContext.get().partitionId()
        kind = np.uint16 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, index, n_docs = None, None, 0
        for batch in batches:
            for rows in balanced_slices(batch):
                if writer is None:
                    writer = SequenceWriter(path, length, kind)
                    system, name = file_system(f"{path}.index")
                    index_out = system.open_output_stream(name)
                    index = pa.ipc.new_file(index_out, index_schema)
                ids, counts = with_end(*tokens.encode(rows.column("text")), end_id)
                starts = writer.total + np.cumsum(counts) - counts
                index.write_batch(pa.record_batch([rows.column("doc_id").cast(id_type), pa.array(starts), pa.array(counts)], schema=index_schema))
                writer.add(ids)
                n_docs += rows.num_rows
        if writer is not None:
            writer.close()
            index.close()
            index_out.close()
            yield pa.record_batch([pa.array([part], pa.int32()), [path], [n_docs], [writer.total], [spark_type]], ["part", "path", "n_docs", "n_tokens", "id_type"])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document its id, the number of tokens before it in all files, its
    own number of tokens, and its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                data = SequenceFile(path)
                system, name = file_system(f"{path}.index")
                index = pa.ipc.open_file(system.open_input_file(name))
                for i in range(index.num_record_batches):
                    rows = index.get_batch(i)
                    places = zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist())
                    ids = [data.tokens(start, n).astype("<u4").tobytes() for start, n in places]
                    starts = pa.array(rows["start"].to_numpy() + before)
                    yield pa.record_batch([rows["doc_id"], starts, rows["n_tokens"], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("before"))
    n_files, id_type = files.agg(F.count(F.lit(1)), F.coalesce(F.max("id_type"), F.lit("long"))).first()
    return placed.repartition(max(1, n_files)).mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
