"""Toxic documents, by a recurrent reader of overlapping word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common
from cabflow.llm.gated_reader import WINDOW, GatedReader, train

#: Labelled documents of each class that the classifier learns from, and how many bytes of each.
TRAINING_DOCUMENTS = 1500
TRAINING_BYTES = 20_000
THRESHOLD = 0.5
#: Bytes of text that a task scores at once.
SCORED_BYTES = 1 << 18


def is_held_out(id_col: Column, one_in: int = 5) -> Column:
    """One in so many ids, by CRC-32 of the id as text; those without an id too."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % one_in == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> GatedReader:
    """Train on a bounded sample, chosen by hashes of the ids, of labelled documents that are not held out.

    Texts of at most ``TRAINING_BYTES`` come first; where a class has too few,
    stretches of longer ones, from a place drawn by the id, fill up the sample. Without documents of
    both classes all texts score alike.
    """
    import numpy as np

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    lengths = texts.groupBy("id").agg((F.max(F.octet_length("text")) > TRAINING_BYTES).alias("long"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(~is_held_out(F.col("id")))
    known = common.stored(known.join(lengths, "id"), "labelled")
    chosen = None
    for value in (0, 1):
        own = known.where(F.col("label") == value).orderBy("long", F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
        chosen = own if chosen is None else chosen.union(own)
    place = F.pmod(F.xxhash64("id"), F.greatest(F.octet_length("text") - TRAINING_BYTES, F.lit(0)) + 1).cast("int")
    stretch = F.substring(F.col("text").cast("binary"), place + 1, F.lit(TRAINING_BYTES)).alias("text")
    rows = sorted(texts.join(F.broadcast(chosen), "id").select("id", stretch, "label").limit(4 * TRAINING_DOCUMENTS).collect())
    return train([bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows], np.int64))


def add_scores(docs: DataFrame, reader: GatedReader, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic. Null is scored as the empty text."""
    import pyarrow as pa

    model = docs.sparkSession.sparkContext.broadcast(reader)
    rows = docs.drop(score_col)
    schema = T.StructType([*rows.schema, T.StructField(score_col, T.DoubleType())])

    text_at = rows.columns.index(text_col)

    def run(batches):
        for batch in batches:
            owners, parts, scores, size = [], [], [-1.0] * batch.num_rows, 0

            def settle():
                for owner, score in zip(owners, model.value.scores(parts).tolist() if parts else [], strict=True):
                    scores[owner] = max(scores[owner], score)
                owners.clear()
                parts.clear()

            for i, text in enumerate(common.text_bytes(batch.column(text_at))):
                before = b""
                for part in common.byte_blocks(text):
                    owners.append(i)
                    parts.append(before + part)
                    before = b" ".join(part.rsplit(None, WINDOW)[1:]) + b" "  # windows run across parts
                    size += len(part)
                    if size >= SCORED_BYTES:
                        settle()
                        size = 0
            settle()
            yield batch.append_column(score_col, pa.array(scores, pa.float64()))

    return rows.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold."""
    names = docs.columns
    numbered = docs.toDF(*[f"c{i}" for i in range(len(names))])
    scored = add_scores(numbered, fit(docs, labels, id_col, text_col), f"c{names.index(text_col)}")
    return scored.where(F.col("score") < THRESHOLD).drop("score").toDF(*names)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = common.read(spark, data_dir, "documents").select("doc_id", "text")
    scored = add_scores(docs, fit(docs, common.read(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
