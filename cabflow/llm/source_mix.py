"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a weight, and the mix as a whole a size in words. A source's
target is its share of that size by weight, but at most ``MAX_REPEATS`` times
what it holds; what is cut off goes to the others, by weight again.

The mix is dealt out in blocks of equal size. Sainte-Laguë's rule gives the
next block to the source with the highest quotient of its target by 1, 3, 5,
..., which yields a whole number of blocks for every source. The same rule
then splits a source's blocks over its shards, which hold a bounded number of
words each. In a shard, documents lie in an order drawn by the seed and are
cut into blocks, and a run of blocks from a drawn start is taken.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.llm import common

WORD = r"[^\x20\x09-\x0D]++"
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix, as a multiple of what all sources hold.
SHARE = 1.5
#: A source, and each of its documents, is taken this many times at most.
MAX_REPEATS = 2
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 19
SEED = 11


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, its number ``place`` by name (null last), ``source_size`` and ``target``, given ``source`` and ``size``.

    A source stops at its bound if its bound by weight is below a level. With
    sources in the order of that ratio, each gives the level that would hold
    if all before it stop and it does not; the largest consistent one holds.
    The windows over all sources see one row of a few numbers for each.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), F.col("place") % len(weights)))
               .withColumn("bound", F.lit(max_repeats) * F.col("source_size"))
               .withColumn("ratio", F.col("bound") / F.col("weight")))
    others = everything.orderBy("ratio", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.lit(share) * F.sum("source_size").over(everything) - F.sum("bound").over(everything) + F.sum("bound").over(others)
    sources = sources.withColumn("level", rest / F.sum("weight").over(others))
    level = F.coalesce(F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything), F.lit(float("inf")))
    return sources.select("source", "place", "source_size", F.least(F.col("weight") * level, F.col("bound").cast("double")).alias("target"))


def apportion(parties: DataFrame, group: str, party: str, weight: str, seats: str) -> DataFrame:
    """Adds ``quota``: how many of a group's ``seats`` each party gets by the highest quotients of its weight.

    The quotients of a weight are weight / 1, weight / 3, weight / 5, and so
    on. Rounding moves the divisor that fits by at most half a seat for each
    party, so only quotients in a narrow band are uncertain: fewer than five
    a party on average are ranked, however many seats there are. Equal
    quotients go to the smaller party. ``seats`` is the same in all rows of
    a group; a party of weight zero gets none.
    """
    whole = Window.partitionBy(group)
    share = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(whole)), F.lit(0.0))
    slack = F.count_if(F.col(weight) > 0).over(whole) / 2
    shares = parties.withColumns({"_share": share, "_slack": slack})
    sure = F.greatest(F.ceil(F.col("_share") * (F.col(seats) - F.col("_slack")) - 0.5) - 1, F.lit(0))
    most = F.floor(F.col("_share") * (F.col(seats) + F.col("_slack")) + 0.5) + 1
    shares = shares.withColumns({"_sure": sure, "_most": most}).withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    bids = (shares.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))))
            .withColumn("_bid", F.col("_share") / (2 * F.col("_seat") - 1)))
    won = (F.row_number().over(whole.orderBy(F.desc("_bid"), party)) <= F.col("_open")) & (F.col("_share") > 0)
    return (bids.withColumn("_won", won).groupBy(*parties.columns, "_sure").agg(F.count_if("_won").alias("_more"))
            .select(*parties.columns, (F.col("_sure") + F.col("_more")).alias("quota")))


def _overlap(first: Column, last: Column, block_words: int) -> Column:
    """Words of a document in blocks ``first`` to before ``last`` of its shard."""
    end = F.least(F.col("before") + F.col("size"), last * block_words)
    return F.greatest(end - F.greatest(F.col("before"), first * block_words), F.lit(0))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document: the id column, ``size``, ``source_size``, ``target`` and ``taken``, its words in the mix.

    A null or empty text has size 0 and is never taken. A null source is a
    source of its own. Repeated rows are documents of their own; the same
    rows give the same mix, in whatever order and partitions they come.
    """
    sizes = common.stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "sizes")
    targets = source_targets(sizes, weights, share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long")
    sources = apportion(targets.select(F.lit(0).alias("all"), "*").withColumn("seats", blocks), "all", "place", "target", "seats")
    sources = common.stored(sources.select(
        F.col("source").alias("of"), "place", "source_size", "target", F.col("quota").alias("seats"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias("shards")), "sources")
    placed = (sizes.join(storage.broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("shard", F.pmod("draw", "shards")))
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("words"), F.first("seats").alias("seats"))
    shards = apportion(shards, "place", "shard", "words", "seats")
    blocks = F.ceil(F.col("words") / block_words)
    shards = shards.select(F.col("place").alias("p"), F.col("shard").alias("s"), blocks.alias("blocks"),
                           F.least("quota", max_repeats * blocks).alias("quota"),
                           F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest(blocks, F.lit(1))).alias("start"))
    shards = common.stored(shards, "shards")
    line = Window.partitionBy("place", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (placed.withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0)))
              .join(storage.broadcast_if_small(shards), (F.col("place") == F.col("p")) & (F.col("shard") == F.col("s"))))
    rounds, end = F.expr("quota div blocks"), F.col("start") + F.col("quota") % F.col("blocks")
    taken = (F.col("size") * rounds + _overlap(F.col("start"), F.least(end, F.col("blocks")), block_words)
             + _overlap(F.lit(0), end - F.col("blocks"), block_words))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document's words enter a mix of one and a half times the corpus."""
    return mix(common.read(spark, data_dir, "documents"))
