"""Ranked lexical search, scoring documents with equal bags of words once.

Only words of the queries can add to a score. Each document is therefore
reduced to the queries' words and how often it holds them. Documents in which
these counts and the length factor are equal form a class: classes are found
by a hash and told apart by their content. All members of a class have the
same scores, so each class is scored once, and its members follow in
ascending order of their ids. A result of k documents needs at most the first
k of a class, so no class grows beyond that, however many copies there are.

Queries are taken in blocks of a bounded number of words, each block against
all documents.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common

TOP = 10
#: Words of the queries that are sent to all tasks at once.
BLOCK_TERMS = 1 << 20
#: Scores that a task computes at once.
CELLS = 1 << 20
#: A sum is made of two halves, split at this bit, so that floating-point sums of each are exact.
HALF = 26


def count_terms(text: bytes, known=None) -> tuple[int, Counter]:
    """Number of words, and how often each occurs; with ``known``, under its number there, others under None."""
    total, counts = 0, Counter()
    for block in common.byte_blocks(text):
        words = block.translate(common.LOWER_ALNUM).split()
        total += len(words)
        counts.update(words if known is None else map(known.get, words))
    return total, counts


def query_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """A row for each query and word: ``query`` (a number), ``item``, ``term``, ``times``, ``block``."""
    import pyarrow as pa

    rows = items.select(F.monotonically_increasing_id().alias("query"), F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    schema = common.extended(T.StructType(rows.schema[:2]), "term binary, times long")

    def run(batches):
        import numpy as np

        for batch in common.small_batches(batches):
            found = [count_terms(t)[1] for t in common.text_bytes(batch.column("text"))]
            at = pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(at), batch.column("item").take(at), pa.array([t for c in found for t in c], pa.binary()),
                 pa.array([n for c in found for n in c.values()], pa.int64())], schema.names)

    terms = common.stored(rows.mapInArrow(run, schema), "query-terms")
    blocks = terms.count() // BLOCK_TERMS + 1
    return terms.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))


def _pair():
    import numpy as np

    return np.dtype([("term", "<i4"), ("times", "<i8")])


def bags(docs: DataFrame, known: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (all words of the text) and ``bag``: numbers of known words, ascending, and how often each occurs."""
    import pyarrow as pa

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        import numpy as np

        for batch in common.small_batches(batches):
            sizes, found = [], []
            for text in common.text_bytes(batch.column("text")):
                n, counts = count_terms(text, known)
                counts.pop(None, None)
                sizes.append(n)
                found.append(np.array(sorted(counts.items()), _pair()).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["id", "n", "bag"])

    return rows.mapInArrow(run, common.extended(T.StructType(rows.schema[:1]), "n long, bag binary"))


def document_frequencies(found: DataFrame, n_terms: int) -> dict[int, int]:
    """In how many documents each known word stands; as many entries as the queries have words at most."""
    import pyarrow as pa

    def run(batches):
        import numpy as np

        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), _pair())["term"], minlength=n_terms)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    return dict(found.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def classes(found: DataFrame, documents: int, words: int, top: int) -> DataFrame:
    """``bag``, length factor ``m`` and the first ``top`` ids of each class of documents that share both."""
    factor = f"100 - 75 + cast((75 * cast(n as decimal(20,0)) * {documents}) div {max(words, 1)} as long)"
    rows = found.where(F.octet_length("bag") > 0).withColumn("m", F.expr(factor)).withColumn("hash", F.xxhash64("m", "bag"))
    key = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("id").asc_nulls_last()))
    return (rows.withColumn("place", place).where(F.col("place") <= top).groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("members"))
            .select("bag", "m", F.col("members.id").alias("members")))


class Scorer:
    """Scores classes for a block of queries, given each word's weight and the queries that hold it."""

    def __init__(self, weights, postings: list[list[tuple[int, int]]], n_queries: int) -> None:
        import numpy as np

        self.weights, self.n_queries = np.array(weights, np.int64), n_queries
        self.sizes = np.array([len(p) for p in postings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.queries, self.times = np.array([x for p in postings for x in p], np.int64).reshape(-1, 2).T

    def scores(self, found: list[bytes], m):
        """A row for each class and a column for each query."""
        import numpy as np

        joined = np.frombuffer(b"".join(found), _pair())
        owner = np.repeat(np.arange(len(found)), [len(b) // _pair().itemsize for b in found])
        term, times = joined["term"], joined["times"]
        part = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[owner]))
        at, size = common.ragged(self.starts[term], self.sizes[term]), self.sizes[term]
        part = np.repeat(part, size) * self.times[at]
        cell, cells = np.repeat(owner, size) * self.n_queries + self.queries[at], len(found) * self.n_queries
        high, low = (np.bincount(cell, half, cells).astype(np.int64) for half in (part >> HALF, part & (1 << HALF) - 1))
        return ((high << HALF) + low).reshape(-1, self.n_queries)


def _best(found: DataFrame, scorer: Scorer, top: int) -> DataFrame:
    """``column`` (the query's), ``score`` and ``id`` of documents that may be among a query's best, at least all that are."""
    import pyarrow as pa
    import pyarrow.compute as pc

    kind = found.schema["members"].dataType.elementType
    schema = common.extended(T.StructType([T.StructField("id", kind)]), "column int, score long")

    def run(batches):
        import numpy as np

        least = np.ones(scorer.n_queries, np.int64)  # scores above 0 count
        step = max(1, CELLS // max(1, scorer.n_queries))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                now = batch.slice(start, step)
                scores = scorer.scores(now.column("bag").to_pylist(), now.column("m").to_numpy())
                if len(scores) >= top:
                    least = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
                row, column = np.nonzero(scores >= least)
                members = now.column("members")
                sizes = pc.list_value_length(members).to_numpy().astype(np.int64)
                first = np.cumsum(sizes) - sizes
                ids = members.flatten()
                order = np.array(pc.rank(ids.take(pa.array(first)), null_placement="at_end", tiebreaker="first").to_numpy(), np.int64)
                score = scores[row, column]
                by = np.lexsort((order[row], -score, column))  # of equal scores, the classes with the smallest ids
                row, column, score = row[by], column[by], score[by]
                place = np.arange(len(column)) - np.searchsorted(column, column)
                row, column, score = (x[place < top] for x in (row, column, score))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(common.ragged(first[row], sizes[row]))), pa.array(np.repeat(column, sizes[row]).astype(np.int32)),
                     pa.array(np.repeat(score, sizes[row]))], schema.names)

    return found.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each row of ``items``: the item column, ``rank`` from 1, the id column and ``score``.

    Equal scores rank by ascending id, null ids last; repeated rows are
    documents, or queries, of their own. Null and empty texts have no words:
    such documents are never found and such queries find nothing.
    """
    spark = docs.sparkSession
    terms, results = query_terms(items, item_col, item_text_col), []
    for (block,) in terms.select("block").distinct().orderBy("block").collect():
        rows = terms.where(F.col("block") == block).collect()
        known = {t: i for i, t in enumerate(sorted({bytes(r["term"]) for r in rows}))}
        queries = {q: i for i, q in enumerate(sorted({r["query"] for r in rows}))}
        postings = [[] for _ in known]
        for r in rows:
            postings[known[bytes(r["term"])]].append((queries[r["query"]], r["times"]))
        found = common.stored(bags(docs, known, id_col, text_col), "bags")
        documents, words = found.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = document_frequencies(found, len(known))
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(known))]
        best = _best(classes(found, documents, words, top), Scorer(weights, postings, len(queries)), top)
        order = Window.partitionBy("column").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = {queries[r["query"]]: r["item"] for r in rows}
        names = spark.createDataFrame(list(named.items()), T.StructType([T.StructField("of", T.IntegerType()), T.StructField("item", terms.schema["item"].dataType)]))
        results.append(best.join(F.broadcast(names), F.col("column") == F.col("of"))
                       .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    if not results:
        kinds = [items.schema[item_col].dataType, T.IntegerType(), docs.schema[id_col].dataType, T.LongType()]
        return spark.createDataFrame([], T.StructType([T.StructField(n, k) for n, k in zip((item_col, "rank", id_col, "score"), kinds, strict=True)]))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(common.read(spark, data_dir, "documents"), common.read(spark, data_dir, "benchmark"))
