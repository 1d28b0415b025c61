"""One entry point per corpus job: each reads its tables from a folder of
Parquet tables and returns a digest of its operator's results."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import embeddings, minhash, packing, passages, quality, token_counts, token_files, warc
from quotaflow.llm.collocations import collocations
from quotaflow.llm.decontamination import find_benchmark_passages
from quotaflow.llm.fill_in_middle import fill_in_middle, restored
from quotaflow.llm.personal_data import ALWAYS, find_personal_data

#: Tokens of a training sequence.
SEQUENCE = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_model(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, or in the one that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents encoded to token files, and each one's place and checksum as
    read back from them."""
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_model("byte_bpe_50k.json"), end_id=0, length=SEQUENCE)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in documents: how much of each kind, and where."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ALWAYS]
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences: each piece's place and checksum."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_model("byte_bpe_50k.json"), end_id=1, length=SEQUENCE)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.93 or more, and which to keep."""
    return embeddings.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once."""
    kept = passages.without_repeated_passages(table(spark, tables_dir, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    found = find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), length=10)
    hits, items = F.size("hit_words").cast("long"), F.size("items").cast("long")
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), items.alias("n_items"), digest.alias("items_sha256"), (hits > 0).alias("contaminated"), "near_items")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and looked up again by their URLs."""
    pages = table(spark, tables_dir, "pages")
    index = warc.write_archive(pages, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.look_up(index, pages).drop("payload")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return minhash.near_duplicates(table(spark, tables_dir, "documents"), width=4, percent=80)


def text_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of documents, and whether they exceed a training sequence."""
    counts = token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_model("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def held_out() -> Column:
    """A third of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model fitted on the labelled documents that aren't held out."""
    labels = table(spark, tables_dir, "labels").filter(~held_out())
    return quality.fit_quality_model(table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    scores = quality.quality_scores(table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents rearranged for learning to fill in the middle, and what each is turned back into."""
    changed = fill_in_middle(table(spark, tables_dir, "documents"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": restored(F.col("output"), F.col("form"))}
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()])


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return collocations(table(spark, tables_dir, "documents"))
