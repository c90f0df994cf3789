"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, root) and returns the documents it keeps;
``root`` is the folder that holds the tables. ``run`` writes every stage's
result to the session's shared folder before the next one reads it, and then
deletes what the stage wrote on its way.

In all stages, repeated rows are documents of their own until near copies go,
columns besides those of documents pass through unchanged, and an empty table
gives an empty result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.curve_shards import along_curve
from lacuna.llm.decontamination import without_items
from lacuna.llm.jaccard_join import Similar, one_of_each_class
from lacuna.llm.mixing import mixed_documents
from lacuna.llm.quality_rules import host_rates, with_counts, with_verdicts
from lacuna.llm.tables import working_tables, written

SHARDS = 16

#: Documents are near copies if they share four fifths of their runs of five words.
NEAR_COPIES = Similar(shingle=5, percent=80)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that fail the quality rules, weighed with how often their host fails.

    Null and empty texts fail; a null source is a host of its own."""
    # The counts take most of the time, so they are made once and written beside the rows.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", "text")
    judged = written(with_counts(rows).select("row", "source", "base_failed", "excess"))
    return with_verdicts(judged, written(host_rates(judged))).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of overlapping documents: the smallest doc_id, null last.

    Texts without words overlap with nothing."""
    return one_of_each_class(docs, NEAR_COPIES)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; leave out documents that are mostly such.

    Null texts have no passages and stay."""
    clean = without_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the sources' documents by weight; some come more than once, some not at all.

    Documents without words are never taken; a null source is the last source."""
    return mixed_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Order the documents along a curve over their metadata and number shards and slots.

    Ties go by doc_id; null metadata has a place of its own."""
    return along_curve(docs, SHARDS, ["source", "lang"], ["n_chars"], ["doc_id"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("mix of sources", mix_by_weight),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        with working_tables(spark):
            docs = written(stage(spark, docs, root), result=True)
    return docs
