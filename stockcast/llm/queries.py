"""The text operators applied to whole tables: one function of (session, data folder) each.

The folder holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as Parquet."""

from __future__ import annotations

import json
import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .collocations import collocations
from .jaccard_join import jaccard_groups
from .line_dedup import line_dedup
from .packing import piece_digests
from .piece_bpe import round_trip_digests
from .quality_classifier import document_quality
from .quality_rules import quality_rules
from .simhash import simhash_groups
from .surrogates import replace_personal_data
from .url_filter import Rule, url_filter
from .vector_search import nearest_vectors
from .warc import archived_pages
from .whitening import whiten

KEY_CONF = "spark.stockcast.surrogateKey"

#: Which sites to take, and which of their parts not.
URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]

PIECE_MODEL, BYTE_RANKS, BYTE_SETTINGS, END_ID = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, or else in ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """Tokens that the byte-level tokenizer's settings add to its ranks, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_file(BYTE_SETTINGS, folder))["added_tokens"]}


def surrogate_key(spark: SparkSession) -> bytes:
    """The key set for the session, or one that nobody keeps."""
    return (spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)).encode()[:64]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, data_dir, name)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the blocks of lines that an earlier one has."""
    return line_dedup(_table(spark, data_dir, "documents").select("doc_id", "text"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data."""
    return replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), surrogate_key(spark))


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    return round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash_groups(_table(spark, data_dir, "documents"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality."""
    return document_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What archives of all pages hold of each, read back from them."""
    return archived_pages(_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return piece_digests(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS, tokenizers), END_ID, added_tokens(tokenizers))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every vector. ``deviation`` is null where it
    does not fit a long."""
    whitened = whiten(_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts with nearly the same three-word runs."""
    return jaccard_groups(_table(spark, data_dir, "documents"))


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return collocations(_table(spark, data_dir, "documents"))
