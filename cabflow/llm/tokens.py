"""Token ids of many texts, encoding each distinct piece of text once.

Byte-pair tokenizers first cut a text by a pattern and then encode each piece
on its own. A cut always falls before a space that follows a letter, digit or
mark, and between a letter and the punctuation after it. Cutting there
beforehand changes no id, and the resulting units repeat so often that most
of the work is looking them up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

CHUNK_BYTES = 4 << 20
#: Distinct units whose ids a Python worker remembers.
MAX_KNOWN_UNITS = 250_000
_CUT = re.compile(rb"(?<=[!-~])(?= )")
#: A word of ASCII and Latin-1 letters, after a space or not: one piece to every supported pattern.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_LETTER, _PUNCTUATION, _SOLID, _LATIN1_LEAD = 1, 2, 4, 0xC3


def _byte_classes():
    import numpy as np

    classes = np.zeros(256, np.uint8)
    for c in range(33, 127):
        classes[c] = _SOLID | (_LETTER if chr(c).isalpha() else 0 if chr(c).isdigit() else _PUNCTUATION)
    return classes


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write printable bytes as themselves and the others, in order, as letters from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in parts that can be encoded one by one."""
    start = 0
    while len(text) - start > CHUNK_BYTES and (cut := _CUT.search(text, start + CHUNK_BYTES // 2)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Encoder:
    """Ids by the ``tokenizers`` library with its defaults: the string of a special token in a text becomes that token."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.classes = _byte_classes()
        self.letters = _byte_letters()
        normal = self.tokenizer.normalizer
        self.folds_case = normal is not None and normal.normalize_str("A\u00c9") == "a\u00e9"
        self.drops_space = self._plain(" a") == self._plain("a")
        words = [" Word", "\u00c9t\u00e9", " stra\u00dfe", "na\u00efvely", " I", "\u00c0\u00e0"]
        self.knows_words = self._word_ids([w.encode() for w in words]) == [array("I", self._plain(w)).tobytes() for w in words]

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of single words straight from the merge table, without the tokenizer's work around it."""
        text = b",".join(words).decode()
        if self.drops_space:
            text = text.replace(" ", "")
        if self.folds_case:
            text = text.lower()
        tokenize = self.tokenizer.model.tokenize
        found = []
        for word in text.split(","):
            word = word.replace(" ", self.letters[32]) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found.append(array("I", [t.id for t in tokenize(word)]).tobytes())
        return found

    def _unit_starts(self, data, bounds):
        """Where units begin; ``bounds`` are the ends of the parts in ``data``."""
        import numpy as np

        kind = self.classes[data]
        lead = np.flatnonzero(data[:-1] == _LATIN1_LEAD) + 1
        kind[lead[(data[lead] != 0x97) & (data[lead] != 0xB7)]] = _SOLID | _LETTER  # all but the signs for times and divided by
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = ((data[1:] == 32) & (kind[:-1] & _SOLID > 0)) | ((kind[:-1] & _LETTER > 0) & (kind[1:] & _PUNCTUATION > 0))
        if self.drops_space:
            start[1:-1] |= data[:-1] == 32
        start[bounds] = True
        return np.flatnonzero(start)

    def _ids_of(self, units: list[bytes]) -> list[bytes]:
        new = [u for u in units if u not in self.known]
        if len(self.known) + len(new) > MAX_KNOWN_UNITS:
            self.known = dict(islice(self.known.items(), MAX_KNOWN_UNITS // 2))  # frequent units were met first
            new = [u for u in units if u not in self.known]
        if self.knows_words:
            words = [u for u in new if _WORD.fullmatch(u)]
            if words:
                self.known.update(zip(words, self._word_ids(words), strict=True))
            new = [u for u in new if u not in self.known]
        coded = self.tokenizer.encode_batch_fast([u.decode("utf-8", "replace") for u in new], add_special_tokens=False)
        self.known.update((u, array("I", c.ids).tobytes()) for u, c in zip(new, coded, strict=True))
        return [self.known[u] for u in units]

    def _encode_parts(self, parts: list[bytes]) -> list:
        import numpy as np
        import pyarrow as pa

        from cabflow.llm.common import LOWER, ragged

        text = b"".join(parts)
        data = np.frombuffer(text.translate(LOWER) if self.folds_case else text, np.uint8)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(parts)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        starts = self._unit_starts(data, bounds)
        bounds = np.searchsorted(starts, bounds)
        if self.drops_space:  # a space on its own has no ids
            sizes = np.diff(starts)
            blank = (sizes == 1) & (data[starts[:-1]] == 32)
            stays = np.ones(len(data), bool)
            stays[starts[:-1][blank]] = False
            data, bounds = data[stays], np.concatenate([[0], np.cumsum(~blank)])[bounds]
            starts = np.concatenate([[0], np.cumsum(sizes[~blank])])
        units = pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                      [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        coded = self._ids_of(units.dictionary.to_pylist())
        sizes = np.array([len(c) // 4 for c in coded], np.int64)
        at = units.indices.to_numpy()
        ids = np.frombuffer(b"".join(coded), np.uint32)[ragged((np.cumsum(sizes) - sizes)[at], sizes[at])]
        ends = np.concatenate([[0], np.cumsum(sizes[at])])[bounds]
        return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def encode(self, texts: list[bytes]) -> Iterator:
        """An array of ids for each text."""
        import numpy as np

        waiting, size, unfinished = [], 0, []

        def flush():
            coded = self._encode_parts([part for part, _ in waiting])
            for ids, (_, last) in zip(coded, waiting, strict=True):
                unfinished.append(ids)
                if last:
                    yield unfinished[0] if len(unfinished) == 1 else np.concatenate(unfinished)
                    unfinished.clear()
            waiting.clear()

        for text in texts:
            if any(s in text.lower() for s in self.special):  # units would cut these strings
                yield from flush()
                size = 0
                yield np.array(self._plain(text.decode("utf-8", "replace")), np.uint32)
                continue
            parts = list(_pieces(text))
            for i, part in enumerate(parts):
                waiting.append((part, i + 1 == len(parts)))
                size += len(part)
                if size >= CHUNK_BYTES:
                    yield from flush()
                    size = 0
        yield from flush()


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its units known."""
    return Encoder(definition)
