"""Jobs over the corpus tables: each takes (spark, root) and returns one digest row per document.

``root`` is the folder that holds the tables. The operators' real outputs
(texts, spans, segments) come from their own modules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm import byte_repeats, curve_shards, decontamination, fill_middle, jaccard_join, language_id, minhash_tables, mixing, passage_dedup, quality_rules, token_alignment, token_counts
from lacuna.llm.tables import written


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and the verdict with the host's failure rate for every document."""
    judged = written(quality_rules.with_counts(documents(spark, root)).drop("text", "lang", "n_chars"))
    return quality_rules.with_verdicts(judged, quality_rules.host_rates(judged)).drop("source", "n_lines", "excess")


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot along a curve over source, language and length; copies stay together."""
    docs = documents(spark, root).select(
        "doc_id",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return curve_shards.along_curve(docs, shards, ["source", "lang"], ["size"], ["doc_id"], copies="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    sized = mixing.sized_documents(documents(spark, root)).select("doc_id", "source", "size", "text_hash")
    return mixing.mixed_words(written(sized)).select(
        "doc_id", "size", "source_size", "target", "taken", "n_blocks", "first_slot"
    )


def count_tokens(spark: SparkSession, root: str, model_file: str | None = None, budget: int = 4096) -> DataFrame:
    """Exact token count of every document; the vocabulary file is looked for in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(documents(spark, root), model_file, budget)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.find_items(documents(spark, root).select("doc_id", "text"), items)
    return found.drop("text").withColumn("contaminated", F.col("n_hit") > 0)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model fitted to four fifths of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = documents(spark, root).select("doc_id", "text", "lang", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    model = language_id.fit(docs.where(fold != 0).select("doc_id", "text", "lang"))
    return language_id.predict(docs.drop("lang"), model).drop("text")


def remove_earlier_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has."""
    return passage_dedup.passage_digests(documents(spark, root))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without long byte strings that occur more than once."""
    return byte_repeats.repeat_digests(documents(spark, root))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of documents that overlap with one another."""
    return jaccard_join.linked_classes(documents(spark, root)).select("doc_id", "n_shingles", "component_id")


def rearrange_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the output and of the way back."""
    return fill_middle.round_trips(fill_middle.output_pieces(documents(spark, root)))


def align_tokenizers(spark: SparkSession, root: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document; files are looked for in the folder TOKENIZER_DIR."""
    file_a = file_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    file_b = file_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    texts = token_alignment.aligned(documents(spark, root), file_a, file_b)
    return token_alignment.with_pair_counts(texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "pairs", "links"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies, and which document of the class stays."""
    return minhash_tables.near_copies(documents(spark, root), jaccard_join.Similar(shingle=5, percent=85))
