"""The corpus pipeline: raw documents in, a deduplicated, cleaned, mixed and tokenized training set out.

Each stage takes all documents that the one before has kept and is written as
Parquet before the next begins, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomgrid.llm.mixture import mixed
from roomgrid.llm.near_duplicates import one_of_each_group
from roomgrid.llm.quality_rules import well_written
from roomgrid.llm.secret_scan import without_secrets
from roomgrid.llm.storage import stored
from roomgrid.llm.subwords import encoded, model_bytes


def keep_well_written(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return well_written(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the secrets in the texts; all documents stay."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its weight in the mix asks for."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in the mix: doc_id, tokens."""
    return encoded(docs, model_bytes()).select("doc_id", "tokens")


STAGES = [
    ("quality rules", keep_well_written),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("mixing sources", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
