"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of the session, the documents its predecessor kept and
the folder of tables.  ``run`` writes every stage's result to the shared folder
before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtrail.llm.exact_copies import drop_copies
from logtrail.llm.mixing import mix_sources
from logtrail.llm.packing import pack_documents
from logtrail.llm.queries import tokenizer_file
from logtrail.llm.similar_sets import keep_one_per_group
from logtrail.llm.toxicity import drop_toxic, fit_toxicity
from logtrail.session import materialize
from logtrail.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not call toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_similar),
    ("mixing sources to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
