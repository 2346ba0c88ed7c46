"""Licence phrases and spans against a search word by word."""

from __future__ import annotations

import random
import re

from cabflow.llm import common, license_scan
from cabflow.llm.license_scan import SuffixAutomaton, scan_licenses, scanner
from cabflow.llm.license_templates import PHRASES, TEMPLATES
from made_up import ODD_TEXTS, documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_places(text):
    words = plain_words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(plain_words(phrase))] == plain_words(phrase))


def test_automaton_knows_exactly_the_runs_of_its_sequences():
    rng = random.Random(2)
    sequences = [[rng.choice([b"a", b"b", b"c"]) for _ in range(12)] for _ in range(4)]
    automaton = SuffixAutomaton(sequences)
    for _ in range(400):
        run = tuple(rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 7)))
        ends = {(n, i) for n, s in enumerate(sequences) for i in range(len(run), len(s) + 1) if tuple(s[i - len(run):i]) == run}
        try:
            state = automaton.find(run)
        except KeyError:
            assert not ends
        else:
            assert automaton.ends[state] == ends


def test_phrases_are_found_at_all_places(spark, monkeypatch):
    monkeypatch.setattr(common.byte_blocks, "__defaults__", (30,))
    rng = random.Random(3)
    parts = ["under the MIT License", "under the", "Apache License, Version 2.0", "apache license", "CC-BY/NC", "cc by", "the mit", "license", "v2"]
    texts = [*ODD_TEXTS, *[" ".join(rng.choice(parts) for _ in range(30)) for _ in range(20)]]
    scan = scanner(tuple(PHRASES.items()), TEMPLATES).scan
    for text in texts:
        n, found, _ = scan((text or "").encode())
        assert n == len(plain_words(text))
        assert sorted((f["start"], f["label"]) for f in found) == plain_places(text)
    rows = scan_licenses(documents(spark, texts)).collect()
    assert [r["n_words"] for r in sorted(rows)] == [len(plain_words(t)) for t in texts]


def test_templates_are_found_whole_and_with_small_changes(spark):
    whole = prose(50, 1) + "\n" + TEMPLATES[1][1] + "\n" + prose(20, 2)
    changed = TEMPLATES[1][1].replace("free of charge", "at no cost")
    found = [r["spans"] for r in sorted(scan_licenses(documents(spark, [whole, changed, TEMPLATES[1][1][:200], prose(300, 4)])).collect())]
    assert [(s["label"], s["start"], s["coverage"]) for s in found[0]] == [("mit", 50, 1.0)]
    assert len(found[1]) == 1 and license_scan.MIN_COVERAGE <= found[1][0]["coverage"] < 1
    assert found[2] == [] and found[3] == []


def test_no_documents(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
