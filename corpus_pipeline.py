"""From raw documents to a training mix, in stages.

Each stage gets what the one before kept, stored as a table, and decides over
all of it.  All but the last return the columns of ``documents``; the mix adds
``copy``, since it takes some documents more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwash.llm.decontamination import drop_leaks
from postwash.llm.mixing import mix
from postwash.llm.near_duplicates import keep_one_of_each
from postwash.llm.secrets import redact
from postwash.llm.toxicity import drop_toxic
from postwash.session import written
from postwash.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't find toxic."""
    return drop_toxic(docs, read_table(spark, tables, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, tables, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    return redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of the ``documents`` in a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)
