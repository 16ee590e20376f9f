"""From raw documents to token sequences: the stages that prepare a training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame; `root` holds the
tables beside the documents, such as labels and benchmark, as <table>.parquet.
`run` writes every stage's result under the work folder and starts the next
one from there, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centinela.llm import byte_pairs, decontamination, near_duplicates, pseudonyms, quality, queries
from centinela.session import fresh_path
from centinela.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(load(spark, root, "documents"), load(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a part of a benchmark item."""
    return decontamination.remove_leaks(docs, load(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by keyed pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key())


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's token IDs."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_ranks(queries.rank_file()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents in `root`."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
