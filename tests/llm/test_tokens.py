"""Token files, packing and counts against the tokenizer applied to whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotaflow.llm import encoding, jobs
from quotaflow.llm.packing import Packer, pack
from quotaflow.llm.token_counts import token_counts
from quotaflow.llm.token_files import SequenceFile, read_token_files, write_token_files

# Made-up fragments whose borders are hard to cut at.
FRAGMENTS = ["a", "B", "é", " ", "  ", "\n", "\t", " ", "　", ".", ",", "'s", "12", "<|endoftext|>", "日本", "́", "😀", " the", "word", "Σ"]


def _texts() -> list[str | None]:
    pick = random.Random(4)
    return [None, "", " ", "x" * 5000, "word " * 6000] + ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 15))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(_texts())], "doc_id long, text string, ids string").repartition(3)


def _encoded(name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(jobs.tokenizer_model(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(_texts())}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_those_of_whole_texts(docs, name):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, jobs.tokenizer_model(name)).collect()}
    want = _encoded(name)
    assert got == {i: (len((t or "").encode()), len(want[i])) for i, t in enumerate(_texts())}


def test_token_files_round_trip_in_order(docs):
    files = write_token_files(docs, jobs.tokenizer_model("byte_bpe_50k.json"), end_id=0, length=64)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files).collect()}
    start = 0
    for i, ids in sorted(_encoded("byte_bpe_50k.json").items()):
        assert got[i] == (start, ids + [0])
        start += len(ids) + 1


def test_token_files_keep_string_ids(docs):
    model = jobs.tokenizer_model("byte_bpe_50k.json")
    named = docs.withColumn("doc_id", F.format_string("d%03d", "doc_id"))
    found = [{r.doc_id: (r.start, r.ids) for r in read_token_files(write_token_files(d, model, end_id=0, length=64)).collect()} for d in (docs, named)]
    assert found[1] == {f"d{i:03d}": place for i, place in found[0].items()}


def test_documents_of_a_batch_read_it_once(docs):
    file = write_token_files(docs.coalesce(1), jobs.tokenizer_model("byte_bpe_50k.json"), end_id=0, length=64).orderBy("part").first()
    data, read = SequenceFile(file.path), []

    class Counted:
        """The file's reader, with a list of the batches it was asked for."""

        def get_batch(self, number, reader=data.reader):
            read.append(number)
            return reader.get_batch(number)

    data.reader = Counted()
    for start in range(0, file.n_tokens - 20, 20):
        assert len(data.tokens(start, 20)) == 20
    assert read == sorted(set(read))


def test_long_pieces_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_CHARACTERS", 50_000)
    model = jobs.tokenizer_model("byte_bpe_50k.json")
    tokens, pick = encoding.TextEncoder(model), random.Random(6)
    for _ in range(20):
        texts = ["".join(pick.choices("日本語文章漢字", k=1000)) for _ in range(10)]
        ids, counts = tokens.encode(pa.array(texts))
        assert ids.tolist() == [i for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False) for i in e.ids]
        assert sum(map(len, tokens.known)) == tokens.characters <= 50_000 and len(counts) == 10


def test_sequences_have_equal_length_and_masked_padding(docs):
    file = write_token_files(docs.coalesce(1), jobs.tokenizer_model("byte_bpe_50k.json"), end_id=0, length=64).orderBy("part").first()
    data = SequenceFile(file.path)
    ids, mask = data.sequence(0)
    assert len(ids) == len(mask) == 64 and mask.all()
    last_ids, last_mask = data.sequence(-(-file.n_tokens // 64) - 1)
    assert last_mask.sum() == (file.n_tokens - 1) % 64 + 1 and not last_ids[~last_mask].any()


def test_pieces_cover_each_document_once_and_fill_sequences(docs):
    want, pieces, sequences = _encoded("byte_bpe_50k.json"), {}, {}
    for r in pack(docs, jobs.tokenizer_model("byte_bpe_50k.json"), end_id=1, length=128).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in pieces.items()} == {i: ids + [1] for i, ids in want.items()}
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 128


def test_packing_takes_the_tightest_window():
    packer = Packer(10, 0)
    placed = {doc: (window, offset) for doc, _, _, window, offset in packer.place(np.array([7, 6, 4, 3]))}
    assert placed == {0: (0, 0), 1: (1, 0), 2: (1, 6), 3: (0, 7)}


def test_packing_leaves_less_than_one_window_of_padding():
    pick = np.random.default_rng(6)
    batches = [np.full(300, 1100), np.full(7, 1100), pick.integers(1, 5000, 400), np.full(50, 1025), np.array([2047]), np.full(90, 1500)]
    packer, ends, used = Packer(2048, 0), {}, 0
    for counts in batches:
        pieces: dict[int, list] = {}
        for doc, start, length, window, offset in packer.place(counts):
            pieces.setdefault(doc, []).append((start, length))
            ends.setdefault(window, []).append((offset, offset + length))
        for doc, count in enumerate(counts.tolist()):
            at = np.cumsum([0, *(n for _, n in sorted(pieces[doc]))]).tolist()
            assert [start for start, _ in sorted(pieces[doc])] == at[:-1] and at[-1] == count
        used += int(counts.sum())
        assert 0 <= 2048 * len(ends) - used < 2048
    for spans in ends.values():
        assert [a for a, _ in sorted(spans)] == [0, *(b for _, b in sorted(spans))][:-1] and max(spans)[1] <= 2048


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = jobs.tokenizer_model("byte_bpe_50k.json")
    assert read_token_files(write_token_files(none, model, 0)).count() == pack(none, model, 1).count() == token_counts(none, model).count() == 0


def test_checksum_is_that_of_little_endian_ids(spark, tmp_path):
    spark.createDataFrame([(5, "abc")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.text_tokens(spark, str(tmp_path)).first()
    ids = Tokenizer.from_str(jobs.tokenizer_model("byte_bpe_50k.json")).encode("abc").ids + [0]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
