"""The training-corpus pipeline: documents in, packed token sequences out.

Each stage gets all rows that the stage before it kept, writes its result as
Parquet and hands the stored table on, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dailyvitals.llm import line_templates, packing, personal_data, quality, simhash
from dailyvitals.llm.components import stored
from dailyvitals.llm.vocabulary import vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, labels))


def _n_words(text: str) -> Column:
    return F.size(F.filter(F.split(text, r"\s+"), lambda word: word != ""))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines they share with earlier ones. What is
    left of a copy, too little for the quality rules and less than a fifth of
    it, goes as well; its text is then empty."""
    counted = docs.withColumn("__words_before", _n_words("text"))
    left = line_templates.drop_recurring_lines(counted)
    is_rest = (_n_words("text") < quality.LEAST_WORDS) & (_n_words("text") * 5 < F.col("__words_before"))
    return left.withColumn("text", F.when(is_rest, "").otherwise(F.col("text"))).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows
    that repeat an id stay or go together, as one document. Documents without
    an id cannot be told apart and all stay."""
    groups = simhash.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id is null").unionByName(
        docs.join(first, "doc_id", "left_semi").select(*docs.columns)
    )


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
