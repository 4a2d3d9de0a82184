"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written as Parquet and read again, so a run
loses at most the stage in hand. All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.line_dedup import line_dedup
from stockcast.llm.native import unused
from stockcast.llm.packing import pack_documents
from stockcast.llm.quality_classifier import fit_classifier, score_texts
from stockcast.llm.queries import BYTE_RANKS, END_ID, added_tokens, surrogate_key, tokenizer_file
from stockcast.llm.simhash import simhash_groups
from stockcast.llm.surrogates import replace_personal_data
from stockcast.session import ensure_checkpoint_dir, stage
from stockcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under one half."""
    model = fit_classifier(docs, read_table(spark, sf_dir, "labels"), "quality")
    score = unused(docs, "_score")
    return score_texts(docs, model, score=score).where(F.col(score) >= 0.5).drop(score)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has, and documents left with nothing."""
    removed = unused(docs, "_removed")
    cut = line_dedup(docs, removed=removed)
    emptied = F.coalesce(F.size(removed) > 0, F.lit(False)) & (F.trim("text") == "")
    return cut.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).drop(removed)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    own, rows = unused(docs, "_doc"), unused(docs, "_rows")
    keyed = docs.withColumn(own, F.struct("doc_id", F.xxhash64("text").alias("version")))
    groups = simhash_groups(keyed, doc_id=own)
    first = stage(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(own)).agg(F.count("*").alias(rows)), "kept")
    kept = keyed.join(first, own)
    if first.where(F.col(rows) > 1).isEmpty():
        return kept.select(docs.columns)
    repeated = kept.where(F.col(rows) > 1).dropDuplicates([own])
    return kept.where(F.col(rows) == 1).union(repeated).select(docs.columns)


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    count = unused(docs, "_replaced")
    hidden = replace_personal_data(docs, surrogate_key(spark), replaced=count)
    return hidden.drop(count).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(BYTE_RANKS), END_ID, added=added_tokens())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_persons),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the documents in ``sf_dir`` to packed sequences."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
