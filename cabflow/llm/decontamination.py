"""Benchmark passages in training documents, found by winnowing.

A passage counts if ``SPAN`` consecutive words of a benchmark item stand in a
document (all of a shorter item). Both sides are winnowed: of the hashes of
all runs of ``GRAM`` words, the smallest in each window of ``SPAN - GRAM + 1``
runs is a fingerprint. Equal spans have equal smallest hashes, so every
shared span shares a fingerprint. Fingerprints are joined, and each hit is
extended: the spans around it are compared with the benchmark's, by their
64-bit hashes.

Everything runs as DataFrame expressions. Documents are cut into overlapping
segments, so that one long text is neither one row nor one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.llm import common

SPAN = 13
GRAM = 7
#: A document is contaminated if at least one in so many of its words is hit.
HIT_ONE_IN = 20
SEGMENT_WORDS = 4096
#: Low bits of a hash that hold its position in a segment.
PLACE_BITS = 13
PLACE = (1 << PLACE_BITS) - 1
#: Fingerprints of a benchmark up to this many (8 bytes each) are sent to all tasks; more are joined by shuffle.
BROADCAST_FINGERPRINTS = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS_OF_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Letters, digits and non-ASCII characters between all others, A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def widen(rows: DataFrame, array: str, result: str, width: int, size: int, combine) -> DataFrame:
    """Adds ``result``: what ``combine`` makes of each ``size`` neighbours, given that of each ``width`` neighbours.

    Runs grow by joining two shorter ones, which may overlap. Places less
    than ``size`` from the end hold other values.
    """
    while width < size:
        step = min(width, size - width)
        later = F.slice(array, step + 1, F.greatest(F.size(array) - step, F.lit(0)))
        rows = rows.withColumn(f"{result}{width + step}", F.zip_with(array, later, lambda a, b: combine(a, b)))
        array, width = f"{result}{width + step}", width + step
    return rows.withColumn(result, F.col(array))


def add_run_hashes(rows: DataFrame, span: int) -> DataFrame:
    """``gram`` and ``span``: hashes of the short and long runs of words from each place, given ``run``, those of the words."""
    gram = min(GRAM, span)
    return widen(widen(rows, "run", "gram", 1, gram, F.xxhash64), "gram", "span", gram, span, F.xxhash64)


def _until(array: str, size: int) -> Column:
    """The places of an array from which a run of ``size`` fits."""
    return F.slice(array, 1, F.greatest(F.size(array) - size + 1, F.lit(0)))


def fingerprints(rows: DataFrame, span: int) -> DataFrame:
    """``print``, with the hashes ``spans`` of all spans that hold its run, and ``first``, where these begin.

    ``rows`` has the hashes of a text's words as ``run``.
    """
    gram = min(GRAM, span)
    window = span - gram + 1
    keys = [c for c in rows.columns if c != "run"]
    starts = F.sequence(F.lit(0), F.greatest(F.size("run") - span, F.lit(0)), F.lit(SEGMENT_WORDS))
    parts = rows.select(*keys, F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("base"), F.slice("run", i + 1, SEGMENT_WORDS + span - 1).alias("run")))).alias("part"))
    hashed = add_run_hashes(parts.select(*keys, "part.*"), span).select(
        *keys, "base", _until("span", span).alias("spans"), F.transform(
            _until("gram", gram), lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))).alias("hashes"))
    picked = widen(hashed, "hashes", "least", 1, window, F.least).select(
        *keys, "base", "spans", F.array_distinct(_until("least", window)).alias("picked"))

    def hit(h: Column) -> Column:
        at = h.bitwiseAND(F.lit(PLACE)).cast("int")
        first = F.greatest(at - (window - 1), F.lit(0))
        return F.struct(h.bitwiseAND(F.lit(~PLACE)).alias("print"), (F.col("base") + first).alias("first"),
                        F.slice("spans", first + 1, at - first + 1).alias("spans"))

    return picked.select(*keys, F.explode(F.transform("picked", hit)).alias("hit")).select(*keys, "hit.*")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """All rows of ``docs``: its id column, text keys, ``n_words``, ``n_hit``, ``items`` (sorted strings) and ``contaminated``.

    Texts that are null or hold no words have no hits, and such items are in
    no document. Repeated documents are judged alike, with or without an id.
    Items with the same id count once; an item without an id hits words but
    is not listed.
    """
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), word_hashes(F.col(item_text_col)).alias("run"))
             .where(F.size("run") > 0))
    sizes = [r[0] for r in items.select(F.least(F.size("run"), F.lit(SPAN))).distinct().collect()]
    texts = docs.select(*common.text_key(F.col(text_col)), word_hashes(F.col(text_col)).alias("run"))
    found = None
    for span in sorted(sizes):
        own = items.where(F.size("run") >= SPAN if span == SPAN else F.size("run") == span)
        passages = add_run_hashes(own, span).select("item", F.explode(_until("span", span)).alias("hash")).distinct()
        prints = fingerprints(own.select("run"), span).select("print").distinct()
        hits = fingerprints(texts, span).join(storage.broadcast_if_small(prints, BROADCAST_FINGERPRINTS), "print", "left_semi")
        extended = hits.select("key1", "key2", "first", F.posexplode("spans").alias("place", "hash")).select(
            "key1", "key2", (F.col("first") + F.col("place")).alias("at"), F.lit(span).alias("size"), "hash").distinct()
        shared = extended.join(passages.select("hash").distinct(), "hash", "left_semi")
        kept = common.stored(shared, "passages")
        named = kept.select("key1", "key2", "hash").distinct().join(passages, "hash").select("key1", "key2", "item")
        part = kept.select("key1", "key2", "at", "size"), named
        found = part if found is None else (found[0].union(part[0]), found[1].union(part[1]))
    n_words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), BETWEEN_WORDS_OF_ANY_CASE), ""))
    counted = docs.select(F.col(id_col), *common.text_key(F.col(text_col)), n_words.cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    if found is None:
        joined = counted.select("*", F.lit(0).cast("long").alias("n_hit"), no_items.alias("items"))
    else:
        covered = found[0].groupBy("key1", "key2").agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("places")).select(
            "key1", "key2", F.aggregate("places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), lambda a, p: F.struct(
                (a["n"] + F.greatest(p["at"] + p["size"] - F.greatest(p["at"], a["end"]), F.lit(0))).alias("n"),
                F.greatest(a["end"], p["at"] + p["size"]).alias("end")))["n"].alias("n_hit"))
        listed = found[1].groupBy("key1", "key2").agg(F.sort_array(F.collect_set("item")).alias("items"))
        joined = (counted.join(covered.join(listed, ["key1", "key2"], "left"), ["key1", "key2"], "left")
                  .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long"))).withColumn("items", F.coalesce("items", no_items)))
    return joined.select(id_col, "key1", "key2", "n_words", "n_hit", "items",
                         ((F.col("n_hit") > 0) & (HIT_ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated."""
    bad = (find_passages(docs, benchmark, id_col, text_col).where("contaminated")
           .select(F.col("key1").alias("_key1"), F.col("key2").alias("_key2")).distinct())
    key1, key2 = common.text_key(F.col(text_col))
    return docs.join(bad, (key1 == F.col("_key1")) & (key2 == F.col("_key2")), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    found = find_passages(common.read(spark, data_dir, "documents"), common.read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
