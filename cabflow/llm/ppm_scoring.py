"""How likely texts are under a byte model: prediction by partial matching.

The model is a trie of byte contexts up to ``ORDER`` long, counted over all
training texts. A byte is predicted from the longest context seen with it.
Each context that was seen, but never with this byte, first pays an escape
(its distinct followers over its occurrences and followers), and the symbols
it knows are excluded further down. Bytes never seen at all share what is
left evenly. The byte 0xFF, which UTF-8 never has, ends every text and fills
the context before its start. Each text's score is the log10 probability of
all its bytes and its end.

The model is trained beforehand and then fixed, so texts can be scored in any
order. It keeps every context and is never in one place: contexts that end
alike form a shard, which has all that their bytes' probabilities depend on.
Texts are held in blocks, and each block looks up its distinct byte sequences
by a join. A score by word frequencies with additive smoothing is given beside
it as a base line.
"""

from __future__ import annotations

from collections import Counter
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common

ORDER = 5
END = b"\xff"
#: Contexts of fewer bytes are few in any corpus, so all shards have them; longer ones are dealt by their last bytes.
SHARED_LEVELS = 3
#: Byte sequences of a shard, on average.
SHARD_GRAMS = 1 << 16
#: Bytes of text that look up their byte sequences together.
BLOCK_BYTES = 32 << 20
#: Frequent words whose counts every task has at hand; all others are joined.
HEAD_WORDS = 200_000
HEAD_WORD_BYTES = 64
SMOOTHING = 0.1
PIECE_BYTES = 1 << 19
MAX_HELD = 400_000


def _mask(n_bytes: int):
    import numpy as np

    return np.uint64((1 << 8 * n_bytes) - 1)


def pieces(texts: list[bytes], order: int = ORDER):
    """Groups of (text number, bytes), each piece led by the ``order`` bytes before it."""
    group, size = [], 0
    for i, text in enumerate(texts):
        data = END * order + text + END
        for at in range(order, len(data), PIECE_BYTES):
            group.append((i, data[at - order:at + PIECE_BYTES]))
            size += len(group[-1][1])
            if size >= PIECE_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def grams(group: list[tuple[int, bytes]], order: int = ORDER):
    """Each scored byte with its context as one number, and the bounds of each piece's numbers."""
    import numpy as np

    data = np.frombuffer(b"".join(p for _, p in group), np.uint8)
    sizes = np.array([len(p) for _, p in group])
    packed = np.zeros(len(data) - order, np.uint64)
    for j in range(order + 1):
        packed <<= np.uint64(8)
        packed |= data[j:len(data) - order + j]
    starts = np.cumsum(sizes) - sizes
    return packed, starts, starts + sizes - order


class Lookup:
    """Finds 64-bit keys by hashing, for whole arrays at once. ``order`` says where each key went."""

    def __init__(self, keys) -> None:
        import numpy as np

        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 1))
        home = self._home(keys)
        self.order = np.argsort(home, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64((1 << 64) - 1))
        self.first = np.searchsorted(home[self.order], np.arange((1 << 64 - int(self.shift)) + 1, dtype=np.uint64)).astype(np.int32)

    def _home(self, keys):
        import numpy as np

        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, wanted):
        """Position of each key, or -1."""
        import numpy as np

        home = self._home(wanted).astype(np.int64)
        at = self.first[home]
        missed = np.flatnonzero(self.keys[at] != wanted)
        left, key, now, end = missed, wanted[missed], at[missed] + 1, self.first[home[missed] + 1]
        at[missed] = -1
        while len(left):
            more = now < end
            left, key, now, end = left[more], key[more], now[more], end[more]
            hit = self.keys[now] == key
            at[left[hit]] = now[hit]
            left, key, now, end = left[~hit], key[~hit], now[~hit] + 1, end[~hit]
        return at


class ContextTrie:
    """Counts of bytes after each context, by length of the context."""

    def __init__(self, levels: list[tuple], shorter: ContextTrie | None = None) -> None:
        """``levels``: contexts of each length with the byte after them, as numbers, and their counts.

        They begin with the empty context, or follow on those of ``shorter``.
        """
        import numpy as np

        self.edges, self.nodes = (list(shorter.edges), list(shorter.nodes)) if shorter else ([], [])
        for level, (keys, counts) in enumerate(levels, len(self.edges)):
            edge = Lookup(keys)
            keys, counts = keys[edge.order], counts[edge.order].astype(np.float64)
            contexts, own = np.unique(keys >> np.uint64(8), return_inverse=True)
            seen, distinct = np.bincount(own, counts, len(contexts)), np.bincount(own, minlength=len(contexts))
            if level:
                shorter, known = self.edges[-1]
                below = np.bincount(own, known["count"][shorter.find(keys & _mask(level))], len(contexts))
            else:
                below = np.zeros(len(contexts))
            node = Lookup(contexts)
            self.edges.append((edge, {"count": counts, "all": (seen + distinct)[own],
                                      "log": np.log10(counts / (seen + distinct)[own])}))
            self.nodes.append((node, {"all": (seen + distinct)[node.order], "distinct": distinct[node.order],
                                      "below": below[node.order]}))

    def log10(self, packed):
        """log10 of the probability of each byte after its context."""
        import numpy as np

        top = len(self.edges) - 1
        edge, known = self.edges[top]
        at = edge.find(packed)
        result = known["log"][at] if len(known["log"]) else np.zeros(len(packed))
        left = np.flatnonzero(at < 0)
        result[left] = 0
        packed = packed[left]
        excluded, out = np.zeros(len(left)), np.zeros(len(left))  # occurrences and number of the excluded symbols
        for level in range(top, -1, -1):
            edge, known = self.edges[level]
            at = edge.find(packed & _mask(level + 1))
            hit = at >= 0
            result[left[hit]] += np.log10(known["count"][at[hit]] / (known["all"][at[hit]] - excluded[hit] - out[hit]))
            left, packed, excluded, out = left[~hit], packed[~hit], excluded[~hit], out[~hit]
            node, has = self.nodes[level]
            at = node.find((packed >> np.uint64(8)) & _mask(level))
            there = at >= 0
            at = at[there]
            escapes = has["distinct"][at] - out[there]
            total = has["all"][at] - excluded[there] - out[there]
            result[left[there]] += np.log10(np.where(escapes > 0, escapes, 1) / np.where(escapes > 0, total, 1))
            excluded[there], out[there] = has["below"][at], has["distinct"][at]
        result[left] -= np.log10(256 - out)
        return result


def levels(packed, counts, lengths) -> list[tuple]:
    """The counted bytes after contexts of each of these lengths."""
    import numpy as np

    found = []
    for length in lengths:
        keys, own = np.unique(packed & _mask(length + 1), return_inverse=True)
        found.append((keys, np.bincount(own, counts, len(keys))))
    return found


def in_blocks(rows: DataFrame, n_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``rows``, which begin with a unique number, and the ``block`` of each: the number of its first row."""
    import pyarrow as pa

    def run(batches):
        block, size = None, 0
        for batch in common.small_batches(batches):
            if batch.num_rows and (block is None or size >= n_bytes):
                block, size = batch.column(0)[0].as_py(), 0
            size += batch.nbytes
            yield batch.append_column("block", pa.array([block] * batch.num_rows, pa.int64()))

    return rows.mapInArrow(run, common.extended(rows.schema, "block long"))


def count_contexts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``block``, ``gram`` (a byte after its longest context) and ``n``, how often ``learned`` texts have it.

    A block can have a gram in more than one row.
    """
    import pyarrow as pa

    def run(batches):
        import numpy as np

        keys, counts, held, block = [], [], 0, None

        def merged():
            found, own = np.unique(np.concatenate(keys), return_inverse=True)
            return found, np.bincount(own, np.concatenate(counts), len(found)).astype(np.int64)

        def out(found, n):
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found.astype(np.int64)), pa.array(n)],
                                              ["block", "gram", "n"])

        for batch in common.small_batches(batches):
            blocks, learned = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            data = common.text_bytes(batch.column(2))
            for now in dict.fromkeys(blocks.tolist()):
                if now != block and keys:
                    yield out(*merged())
                    keys, counts, held = [], [], 0
                block = now
                for known in (True, False):
                    for group in pieces([data[i] for i in np.flatnonzero((blocks == now) & (learned == known))], order):
                        packed, _, ends = grams(group, order)
                        scored = np.ones(len(packed), bool)
                        scored[common.ragged(ends[:-1], np.full(len(ends) - 1, order))] = False
                        found, n = np.unique(packed[scored], return_counts=True)
                        keys.append(found)
                        counts.append(n * known)
                        held += len(found)
                        if held > 8 * MAX_HELD:
                            found, n = merged()
                            keys, counts, held = [found], [n], len(found)
                            if held > 4 * MAX_HELD:
                                yield out(found, n)
                                keys, counts, held = [], [], 0
        if keys:
            yield out(*merged())

    return texts.select("block", "learned", "text").mapInArrow(run, "block long, gram long, n long")


def gram_scores(counted: DataFrame, order: int = ORDER, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``gram`` and ``log``, the log10 probability of its last byte after the others.

    ``counted`` has each gram once and its count ``n``, which is 0 for those to be predicted only.
    """
    import pyarrow as pa

    n_shared = min(SHARED_LEVELS, order + 1)
    short = (counted.where("n > 0").groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * n_shared) - 1)).alias("gram"))
             .agg(F.sum("n").alias("n")).toArrow())
    shared = counted.sparkSession.sparkContext.broadcast(
        ContextTrie(levels(short["gram"].to_numpy().astype("uint64"), short["n"].to_numpy(), range(n_shared))))
    ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED_LEVELS) - 1))
    shard = F.pmod(F.xxhash64(ending), F.lit(counted.count() // shard_grams + 1))

    def run(table):
        packed, n = table["gram"].to_numpy().astype("uint64"), table["n"].to_numpy()
        trie = ContextTrie(levels(packed[n > 0], n[n > 0], range(n_shared, order + 1)), shared.value)
        return pa.table({"gram": table["gram"], "log": trie.log10(packed)})

    return counted.select(shard.alias("shard"), "gram", "n").groupBy("shard").applyInArrow(run, "gram long, log double")


def byte_scores(texts: DataFrame, order: int = ORDER, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``row`` and ``score``, the log10 probability of its text, under the model of all ``learned`` texts.

    ``texts`` has ``row``, ``text``, ``learned`` and ``block``, and is read more than once.
    """
    import pyarrow as pa

    seen = common.stored(count_contexts(texts, order), "contexts")
    counted = common.stored(seen.groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    known = seen.join(common.stored(gram_scores(counted, order, shard_grams), "grams"), "gram").select("block", "gram", "log")

    def run(own, known):
        import numpy as np

        place = Lookup(known["gram"].to_numpy().astype(np.uint64))
        logs, found = known["log"].to_numpy()[place.order], []
        for batch in common.small_batches(own.select(["text"]).to_batches(), 1 << 20):
            scores = np.zeros(batch.num_rows)
            for group in pieces(common.text_bytes(batch.column(0)), order):
                packed, starts, ends = grams(group, order)
                at = place.find(packed)  # -1 only where two pieces meet
                sums = np.concatenate([[0], np.cumsum(np.where(at < 0, 0, logs[at]))])
                np.add.at(scores, [i for i, _ in group], sums[ends] - sums[starts])
            found.append(scores)
        return pa.table({"row": own["row"], "score": np.concatenate(found)})

    return (texts.select("block", "row", "text").groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(run, "row long, score double"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: words between white space, A-Z in lower case."""
    import pyarrow as pa

    def run(batches):
        counts = Counter()
        for batch in common.small_batches(batches):
            for text in common.text_bytes(batch.column(0)):
                for block in common.byte_blocks(text):
                    counts.update(block.translate(common.LOWER).split())
                if len(counts) > MAX_HELD:
                    yield out(counts)
                    counts.clear()
        yield out(counts)

    def out(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def is_held_out(id_col: Column, one_in: int = 10) -> Column:
    """One in so many ids, by CRC-32 of the id as text; those without an id too."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % one_in == 0, F.lit(True))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    Columns: the id, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (of these, seen in training), ``train_tokens``,
    ``base_score`` (word frequencies) and ``score`` (the byte model), both as
    log10. A null text is an empty one; repeated rows are scored alike; with
    nothing to learn from, all bytes are equally likely.
    """
    import pyarrow as pa

    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = common.stored(in_blocks(rows.withColumn("learned", ~is_held_out(F.col("id")))), "texts", compression="zstd")
    learned = rows.where("learned").select("text")
    by_bytes = common.stored(byte_scores(rows, order), "scores")
    words = common.stored(count_words(learned), "words")
    n_texts = learned.count()
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + n_texts, distinct + (n_texts > 0)
    share = F.log10((F.coalesce(F.col("n"), F.lit(0)) + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    frequent = (words.where(F.octet_length("word") <= HEAD_WORD_BYTES).orderBy(F.desc("n"), "word").limit(HEAD_WORDS)
                .select("word", share.alias("share")).toArrow())
    head = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), frequent["share"].to_pylist(), strict=True)))
    end_share = log10((n_texts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))

    numbered = rows.select("row", "id", "text")
    schema = T.StructType([numbered.schema["row"], rows.schema["id"], *T.StructType.fromDDL(
        "word binary, times long, n_tokens long, n_known long, base_score double")])

    def run(batches):
        for batch in common.small_batches(batches):
            texts, numbers = common.text_bytes(batch.column(2)), batch.column(0).to_pylist()
            rare, sums = ([], [], []), ([], [], [])
            known = head.value
            for number, text in zip(numbers, texts, strict=True):
                counts = Counter()
                for block in common.byte_blocks(text):
                    counts.update(block.translate(common.LOWER).split())
                n_known, base = int(n_texts > 0), end_share
                for word, times in counts.items():
                    if (value := known.get(word)) is None:
                        rare[0].append(number)
                        rare[1].append(word)
                        rare[2].append(times)
                    else:
                        n_known += times
                        base += times * value
                for column, value in zip(sums, (1 + counts.total(), n_known, base), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b" %d" % n for n in numbers], pa.binary()),  # no word has a space
                 pa.array([0] * len(numbers), pa.int64()), pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()),
                 pa.array(sums[2], pa.float64())], schema.names)
            if rare[0]:
                rest = len(rare[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rare[0], pa.int64()), pa.nulls(rest, batch.schema.field(1).type), pa.array(rare[1], pa.binary()),
                     pa.array(rare[2], pa.int64()), pa.nulls(rest, pa.int64()), pa.nulls(rest, pa.int64()),
                     pa.nulls(rest, pa.float64())], schema.names)

    scored = numbered.mapInArrow(run, schema).join(words, "word", "left").unionByName(by_bytes, allowMissingColumns=True)
    return (scored.groupBy("row").agg(
        F.max("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("base_score") + F.sum(F.col("times") * share)).alias("base_score"), F.sum("score").alias("score"))
        .select(id_col, is_held_out(F.col(id_col)).alias("held_out"), "n_tokens", "n_known",
                F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(common.read(spark, data_dir, "documents"))
