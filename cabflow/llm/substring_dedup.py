"""Passages that occur more than once in a corpus, found by fixed-block anchors.

A passage counts if ``WINDOW`` consecutive words also start at another place.
Every document is cut into blocks of ``ANCHOR`` words that do not overlap,
just short enough for each window to hold a whole one. These are the
reference blocks, or anchors. Every run of ``ANCHOR`` words of every document
probes them. Where an anchor is found at a second place, the windows that
hold it are compared in full, which extends the hit to all repeated words
around it.

Both comparisons ask the same of many hashes: which occur twice? Tasks sort
the hashes of their texts, deal them into buckets by value and send each as
one array. What repeats within a task is known there, so however common a
passage is, each task sends its hash only once or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import common

WINDOW = 35
#: Any run of 2 * ANCHOR - 1 words holds an aligned block of ANCHOR words.
ANCHOR = (WINDOW + 1) // 2
#: Hashes that a task gathers before it deals them out.
GATHERED = 1 << 20
#: Bytes of text for each bucket of hashes.
BUCKET_BYTES = 16 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
BUCKETED = "bucket int, known boolean, hashes binary, own binary, key1 binary, key2 binary, at binary"


def word_hashes(words: list[bytes]):
    import numpy as np
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class Rolling:
    """Hash of every run of ``size`` words, from the hashes of the words."""

    def __init__(self) -> None:
        import numpy as np

        self.power = self.inverse = np.ones(1, np.uint64)

    def __call__(self, words, size: int):
        import numpy as np

        if len(words) < size:
            return words[:0]
        if len(self.power) < len(words):
            n = 2 * len(words)
            self.power = np.cumprod(np.full(n, MULTIPLIER, np.uint64))
            self.inverse = np.cumprod(np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.power[:len(words)])])
        mixed = (sums[size:] - sums[:-size]) * self.inverse[:len(words) - size + 1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def word_blocks(text: bytes, overlap: int):
    """Hashes of the words in long stretches that share ``overlap`` words, with each stretch's first word."""
    import numpy as np

    at, carry = 0, np.zeros(0, np.uint64)
    for block in common.byte_blocks(text):
        hashes = np.concatenate([carry, word_hashes(block.split())])
        yield at, hashes
        carry = hashes[max(0, len(hashes) - overlap):]
        at += len(hashes) - len(carry)


class Dealer:
    """Gathers hashes of a task and deals them into buckets by value."""

    def __init__(self, bits: int) -> None:
        self.bits, self.held, self.size = bits, [], 0

    def add(self, key: tuple[int, int], hashes, own, places):
        """``own``: those of the hashes whose places in the text ask whether they occur elsewhere."""
        import numpy as np

        self.held.append((hashes, own, np.full(len(own), key[0]), np.full(len(own), key[1]), places))
        self.size += len(hashes)
        if self.size >= GATHERED:
            yield self.deal()

    def deal(self):
        import numpy as np
        import pyarrow as pa

        hashes, own, key1, key2, at = (np.concatenate(c) for c in zip(*self.held, strict=True))
        self.held, self.size = [], 0
        found, counts = np.unique(hashes, return_counts=True)
        many = found[counts > 1]
        sent = np.sort(np.concatenate([found, many]))
        repeated = counts[np.searchsorted(found, own)] > 1
        rows = [(int(key1[repeated][0]) % (1 << self.bits), True, b"", b"", *(c[repeated].tobytes() for c in (key1, key2, at)))
                ] if repeated.any() else []
        own, key1, key2, at = (c[~repeated] for c in (own, key1, key2, at))
        order = np.argsort(own, kind="stable")
        own, key1, key2, at = (c[order] for c in (own, key1, key2, at))
        edges = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else np.zeros(1, np.uint64)
        a, b = np.append(np.searchsorted(sent, edges), len(sent)), np.append(np.searchsorted(own, edges), len(own))
        rows += [(i, False, sent[a[i]:a[i + 1]].tobytes(), *(c[b[i]:b[i + 1]].tobytes() for c in (own, key1, key2, at)))
                 for i in range(1 << self.bits) if a[i] < a[i + 1]]
        kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 5)
        names = ("bucket", "known", "hashes", "own", "key1", "key2", "at")
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repeated_places(dealt: DataFrame, bits: int) -> DataFrame:
    """``key1``, ``key2`` and ``at`` of the places whose hash occurs at another place too."""
    import pyarrow as pa

    def run(batches):
        import numpy as np

        current, sent, asked = None, [], []

        def places(key1, key2, at):
            return pa.RecordBatch.from_arrays([pa.array(key1), pa.array(key2), pa.array(at)], ["key1", "key2", "at"])

        def settle():
            hashes = np.sort(np.concatenate(sent))
            own, *place = (np.concatenate(c) for c in zip(*asked, strict=True))
            sent.clear()
            asked.clear()
            after = np.searchsorted(hashes, own) + 1
            twice = np.append(hashes, hashes[-1] + np.uint64(1))[after] == own
            return places(*(c[twice] for c in place))

        for batch in batches:
            for i in range(batch.num_rows):
                bucket, known, hashes, own, *place = (c[i].as_py() for c in batch.columns)
                place = [np.frombuffer(p, np.int64) for p in place]
                if known:
                    yield places(*place)
                    continue
                if bucket != current and sent:
                    yield settle()
                current = bucket
                sent.append(np.frombuffer(hashes, np.uint64))
                asked.append((np.frombuffer(own, np.uint64), *place))
        if sent:
            yield settle()

    return (dealt.repartition(1 << bits, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "key1 long, key2 long, at long")
            .groupBy("key1", "key2").agg(F.collect_set("at").alias("places")))


def find_repeats(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key1``, ``key2`` (of the text) and ``places``: the starts of the windows that also start elsewhere.

    ``texts`` has the two keys and ``text``.
    """
    anchor = (window + 1) // 2
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // BUCKET_BYTES).bit_length()

    def probe(batches):
        import numpy as np

        roll, dealer = Rolling(), Dealer(bits)
        for batch in common.small_batches(batches):
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for key, text in zip(keys, common.text_bytes(batch.column(2)), strict=True):
                for at, words in word_blocks(text, anchor - 1):
                    hashes = roll(words, anchor)
                    aligned = np.arange(-at % anchor, len(hashes), anchor)
                    yield from dealer.add(key, hashes, hashes[aligned], aligned + at)
        if dealer.held:
            yield dealer.deal()

    def extend(batches):
        import numpy as np

        roll, dealer = Rolling(), Dealer(bits)
        for batch in common.small_batches(batches):
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            anchors = batch.column(3)
            for i, (key, text) in enumerate(zip(keys, common.text_bytes(batch.column(2)), strict=True)):
                hits = np.sort(anchors[i].values.to_numpy())
                for at, words in word_blocks(text, window - 1):
                    hashes = roll(words, window)
                    inside = np.arange(len(hashes)) + at
                    nearest = np.searchsorted(hits, inside)
                    holds = np.append(hits, np.int64(1) << 62)[nearest] <= inside + window - anchor
                    yield from dealer.add(key, hashes[holds], hashes[holds], inside[holds])
        if dealer.held:
            yield dealer.deal()

    anchors = common.stored(repeated_places(texts.select("key1", "key2", "text").mapInArrow(probe, BUCKETED), bits), "anchors")
    near = texts.join(anchors, ["key1", "key2"]).select("key1", "key2", "text", "places")
    return repeated_places(near.mapInArrow(extend, BUCKETED), bits)


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words outside all repeated windows, joined by one space.

    Words stand between ASCII white space and are compared unchanged. All
    places of a repeated passage lose it. Null and empty texts have no words;
    repeated rows of ``window`` words or more lose all of them. Columns of
    ``docs`` with the names of results are replaced.
    """
    import pyarrow as pa

    results = ["n_words", "n_removed", "kept"]
    rows = docs.drop(*[c for c in results if c != text_col])
    key1, key2 = common.text_key(F.col(text_col))
    texts = docs.select(key1, key2, F.col(text_col).alias("text"))
    repeats = common.stored(find_repeats(texts, window), "repeats")
    repeats = repeats.select(F.col("key1").alias("_key1"), F.col("key2").alias("_key2"), F.col("places").alias("_places"))
    joined = rows.join(repeats, (key1 == F.col("_key1")) & (key2 == F.col("_key2")), "left").drop("_key1", "_key2")
    schema, own = common.extended(rows.schema, "n_words long, n_removed long, kept string"), rows.columns

    def run(batches):
        import numpy as np

        for batch in common.small_batches(batches):
            places, counts, kept = batch.column("_places"), ([], []), []
            for i, text in enumerate(common.text_bytes(batch.column(text_col))):
                words = text.split()
                gone = 0
                if places[i].is_valid:
                    starts = places[i].values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    change[starts] += 1
                    change[starts + window] -= 1
                    stays = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    counts[0].append(len(words))
                    words = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                else:
                    counts[0].append(len(words))
                counts[1].append(gone)
                kept.append(b" ".join(words))
            columns = [batch.column(c) for c in own]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in counts),
                                              pa.array(kept, pa.binary()).cast(pa.string())], schema.names)

    return joined.mapInArrow(run, schema)


def drop_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without their repeated passages; texts that have none keep their layout. ``n_chars`` follows the text."""
    names = docs.columns
    numbered = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = f"c{names.index(text_col)}"
    clean = remove_repeats(numbered, text)
    after = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col(text))
    new = {text_col: after}
    if "n_chars" in names:
        old = F.col(f"c{names.index('n_chars')}")
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(old)
    return clean.select(*[new.get(name, F.col(f"c{i}")).alias(name) for i, name in enumerate(names)])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    found = remove_repeats(common.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
