"""Corpus jobs `(spark, root) -> DataFrame` over a folder of `<table>.parquet` files."""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from centinela.llm import (byte_pairs, chat, decontamination, language_model, near_duplicates, pseudonyms, quality,
                           quality_rules, toxicity, url_filter)
from centinela.sources.tables import load


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from its ID's text; a NULL ID has none."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    documents = load(spark, root, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(documents, load(spark, root, "labels"), ~held_out)
    return _judged(toxicity.score_toxicity(documents, model), held_out, 0.3)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    documents = load(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = quality.fit_quality(documents, load(spark, root, "labels"), ~held_out)
    return _judged(quality.score_quality(documents, model), held_out, 0.5)


URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by URL_RULES, else by the reputation of its host."""
    return url_filter.judge_pages(load(spark, root, "pages"), URL_RULES)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and line counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(load(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and digests."""
    return byte_pairs.round_trip(load(spark, root, "documents"), byte_pairs.read_ranks(rank_file()))


def rank_file(folder: str | None = None) -> str:
    """The multilingual byte-pair ranks in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by keyed pseudonyms; PSEUDONYM_KEY in the environment is the key."""
    return pseudonyms.pseudonymise(load(spark, root, "documents"), pseudonym_key())


@lru_cache(maxsize=1)
def _session_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret key of the pseudonyms. Whoever knows it can reverse them, so without one set each process draws its own."""
    return os.environ.get("PSEUDONYM_KEY") or _session_key()


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates.label_documents(load(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a part of a benchmark item, also with other numbers or names, per item."""
    return decontamination.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark")).select(
        "doc_id", "item_id", "n_windows")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model; a fifth of the documents is held out of training."""
    held_out = F.coalesce(_fold("doc_id", 5) == 1, F.lit(False))
    scores = language_model.score_texts(load(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def chat_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as one training sequence."""
    return chat.format_conversations(load(spark, root, "conversations"))
