"""From raw documents to training sequences, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and drops toxic ones, keeps one
of each group of near-duplicates, removes passages that repeat across the
corpus, drops documents that hold benchmark passages, and packs the rest
into token sequences. Each stage is written as Parquet to the cluster's
shared folder and reread as the next one's input. All stages but the last
return the columns of ``documents``; ``labels`` and ``benchmark`` are read
from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import common, decontamination, packing, simhash_dedup, substring_dedup, tokens, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, common.read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    common.prepare(spark)
    return simhash_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    common.prepare(spark)
    return substring_dedup.drop_repeats(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, common.read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each sequence with its token ids and their checksum."""
    common.prepare(spark)
    packed = packing.pack(docs, tokens.tokenizer_definition(packing.TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = common.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name)
    return docs
