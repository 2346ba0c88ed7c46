"""Licences in documents, by a suffix automaton of licence texts.

The automaton knows every run of words of all templates and phrases. A
document streams through it: after each word it holds the longest run of
words up to there that some template has (the matching statistics). Long
matches that follow each other both in the document and in a template are
chained, and a template of which a chain covers enough is a licence found.
Phrases that name a licence are found at every place where they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common
from cabflow.llm.license_templates import PHRASES, TEMPLATES

#: Words that a match needs to be chained.
MIN_MATCH = 4
#: Words of a document that a chain may skip.
MAX_GAP = 12
#: Share of a template's words that a chain must cover.
MIN_COVERAGE = 0.8


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(common.LOWER_ALNUM).split()


class SuffixAutomaton:
    """All runs of words of several sequences. State 0 is the empty run."""

    def __init__(self, sequences: Iterable[Sequence[bytes]]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                self.ends[state].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run that ends with ``word`` after ``state``, and of no longer one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def find(self, sequence: Sequence[bytes]) -> int:
        """The state that stands for a known run."""
        state = 0
        for word in sequence:
            state = self.next[state][word]
        return state


class Scanner:
    """Phrases and template spans in streams of words."""

    def __init__(self, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]]) -> None:
        texts = [words_of(t) for _, t in templates]
        named = [(words_of(p), label) for p, label in phrases.items()]
        self.labels, self.sizes = [label for label, _ in templates], [len(t) for t in texts]
        self.automaton = SuffixAutomaton([*texts, *[p for p, _ in named]])
        own: dict[int, list[tuple[int, str]]] = {}
        for phrase, label in named:
            own.setdefault(self.automaton.find(phrase), []).append((len(phrase), label))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = own.get(state, []) + self.phrases[self.automaton.link[state]]

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, phrases found and spans of templates found."""
        following, link, lengths, phrases = self.automaton.next, self.automaton.link, self.automaton.length, self.phrases
        state = size = n = 0
        found, matches = [], []
        for block in common.byte_blocks(text):
            for word in block.translate(common.LOWER_ALNUM).split():
                n += 1
                target = following[state].get(word)
                if target is None:
                    if not state:
                        continue
                    if size >= MIN_MATCH:
                        matches.append((n - 1, size, state))
                    while state and word not in following[state]:
                        state = link[state]
                    size = lengths[state]
                    target = following[state].get(word)
                    if target is None:
                        size = 0
                        continue
                state = target
                size += 1
                for length, label in phrases[state]:
                    if length <= size:
                        found.append({"label": label, "start": n - length})
        if size >= MIN_MATCH:
            matches.append((n, size, state))
        return n, found, self.chain(matches)

    def chain(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Spans of templates that chained matches (end, size, state) cover enough of."""
        chains: dict[int, list[int]] = {}  # template: first and last word in the text, last word in the template, words covered
        spans = []

        def close(template: int) -> None:
            start, end, _, covered = chains.pop(template)
            share = covered / self.sizes[template]
            if share >= MIN_COVERAGE:
                spans.append({"label": self.labels[template], "start": start, "end": end, "coverage": share})

        for end, size, state in matches:
            places: dict[int, list[int]] = {}
            for template, at in self.automaton.ends[state]:
                if template < len(self.sizes):
                    places.setdefault(template, []).append(at)
            for template, ends in places.items():
                held = chains.get(template)
                if held and end - size <= held[1] + MAX_GAP and (after := [e for e in ends if e > held[2]]):
                    at = min(after)
                    chains[template] = [held[0], end, at, held[3] + min(size, at - held[2], end - held[1])]
                else:
                    if held:
                        close(template)
                    chains[template] = [end - size, end, min(ends), size]
        for template in list(chains):
            close(template)
        return spans


@lru_cache(maxsize=4)
def scanner(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases), templates)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document: the id column, ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` lists label and first word (from 0) of each place,
    ``spans`` label, first word, word after the last and the share of the
    template covered. Null and empty texts have no words. Repeated rows are
    scanned alike.
    """
    import pyarrow as pa

    rows = docs.select(F.col(id_col), F.col(text_col))
    known = tuple(phrases.items()), tuple(templates)
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(
        "n_words long, phrases array<struct<label string, start long>>, "
        "spans array<struct<label string, start long, end long, coverage double>>")])
    place = [("label", pa.string()), ("start", pa.int64())]
    kinds = pa.int64(), pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("end", pa.int64()), ("coverage", pa.float64())]))

    def run(batches):
        scan = scanner(*known).scan
        for batch in common.small_batches(batches):
            found = [scan(text) for text in common.text_bytes(batch.column(1))]
            columns = zip(*found, strict=True) if found else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], schema.names)

    return rows.mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document; the score is the largest share of a template, 1 for a phrase."""
    found = scan_licenses(common.read(spark, data_dir, "documents"))

    def joined(labels):
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    named = F.size("phrases") > 0
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"))
