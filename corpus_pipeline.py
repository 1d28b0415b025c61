"""From raw documents to packed training sequences.

Every stage reads what the one before it kept, written as Parquet to the shared
folder, so a stage neither repeats earlier work nor depends on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import jobs
from quotaflow.llm.decontamination import find_benchmark_passages
from quotaflow.llm.minhash import near_duplicates
from quotaflow.llm.packing import pack
from quotaflow.llm.personal_data import mask_personal_data
from quotaflow.llm.quality import good_documents
from quotaflow.llm.workspace import own_name, row_key, stored

#: Id of <|endoftext|>, which ends each document.
END_OF_TEXT = 50256


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more. A null text is
    judged like an empty one."""
    return good_documents(docs, jobs.quality_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents but the copies: of each group that shares 80 % of its
    five-word shingles, the one with the smallest id stays, or the first row
    of that id. A document without an id stays only if all of its group lack one.
    Texts without words, or null, all stay."""
    row = own_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    ids = rows.select(F.col(row).alias("_row"), "doc_id")
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width=5, percent=80)
    members = found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")).join(ids, "_row")
    members = stored(members, "members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("_group").agg(F.min(order)["_row"].alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    first = stored(first.select("_group", "_first"), "first-rows")
    copies = members.join(first, "_group").filter("_row != _first").select(F.col("_row").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item, or a
    whole shorter item. Texts without words, or null, stay."""
    key = own_name(docs, "_leaked")
    found = find_benchmark_passages(docs, jobs.table(spark, sf_dir, "benchmark"))
    leaked = found.filter(F.size("hit_words") > 0).select(F.col("row_key").alias(key)).distinct()
    return docs.join(leaked, row_key() == F.col(key), "left_anti")


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the number of
    characters brought up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack(docs, jobs.tokenizer_model("byte_bpe_50k.json"), END_OF_TEXT, jobs.SEQUENCE)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
