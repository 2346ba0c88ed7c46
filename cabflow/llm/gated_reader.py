"""A small recurrent classifier of short word windows, in numpy.

Each word enters as two vectors: one of its own, and the mean of those of its
character sequences, which unseen forms of a known word share. Two gated
recurrent layers read a window forwards and backwards, attention weighs the
states, and a logistic output judges their mean. Vectors live in hashed
tables of fixed size.
"""

from __future__ import annotations

from cabflow.llm.common import LOWER_ALNUM, ragged

BUCKET_BITS = 15
SIZE = 8
HIDDEN = 8
CHAR_RUNS = (3, 4, 5)
WINDOW = 8
#: Training looks at the windows from every fourth word, scoring at all.
TRAINING_STRIDE = 4
#: Steps of each training round at least, so that few texts are read more often.
TRAINING_STEPS = 25
MARK = 32


class WindowedTexts:
    """Words of texts as numbers, the texts' overlapping windows, and the hashed inputs of each distinct word.

    A window starts at every ``stride``-th word from which a whole one fits; a shorter text is one window.
    """

    def __init__(self, texts: list[bytes], stride: int = 1) -> None:
        import numpy as np
        import pyarrow as pa

        data = np.frombuffer(b" ".join([t.translate(LOWER_ALNUM) for t in texts]) + b" ", np.uint8)
        inside = np.concatenate([[False], data != MARK])
        change = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = change[::2], change[1::2]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.first_word = np.searchsorted(starts, bounds)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:]])])
        coded = words.dictionary_encode()
        self.words = coded.indices.to_numpy()
        self._hash(coded.dictionary)
        counts = np.diff(self.first_word)
        per_text = np.maximum(1, -(-(counts - WINDOW) // stride) + 1)
        self.text_of = np.repeat(np.arange(len(texts)), per_text)
        self.first_window = np.concatenate([[0], np.cumsum(per_text)])
        begin = self.first_word[self.text_of] + (np.arange(len(self.text_of)) - self.first_window[self.text_of]) * stride
        places = begin[:, None] + np.arange(WINDOW)
        there = places < self.first_word[self.text_of + 1][:, None]
        self.windows = np.where(there, np.append(self.words, 0)[np.minimum(places, len(self.words))], self.n_words)

    def _hash(self, dictionary) -> None:
        """Table rows of each distinct word and of its character runs; words are marked at both ends."""
        import numpy as np

        self.n_words = len(dictionary)
        sizes = np.array([len(w) for w in dictionary.to_pylist()], np.int64)
        padded = np.full(int(sizes.sum()) + 2 * self.n_words + max(CHAR_RUNS), MARK, np.uint64)
        self.starts = np.cumsum(sizes + 2) - sizes - 2
        padded[ragged(self.starts + 1, sizes)] = np.frombuffer(b"".join(dictionary.to_pylist()), np.uint8)
        total = int(sizes.sum()) + 2 * self.n_words
        left = np.repeat(self.starts + sizes + 2, sizes + 2) - np.arange(total)
        shift, mix = np.uint64(64 - BUCKET_BITS), np.uint64(0x9E3779B97F4A7C15)
        self.runs, self.run_count = [], np.maximum(1, sum(np.maximum(0, sizes + 3 - n) for n in CHAR_RUNS)).astype(np.float32)
        for n in CHAR_RUNS:
            value = np.full(total, n, np.uint64)
            for j in range(n):
                value = value * np.uint64(1_000_003) + padded[j:total + j]
            self.runs.append(np.where(left >= n, ((value * mix) >> shift).astype(np.int64), 1 << BUCKET_BITS))
        power = np.uint64(0x100000001B3) ** np.arange(int(sizes.max(initial=0)) + 2, dtype=np.uint64)
        place = np.arange(total) - np.repeat(self.starts, sizes + 2)
        sums = np.add.reduceat(padded[:total] * power[place], self.starts) if self.n_words else np.zeros(0, np.uint64)
        self.word_rows = ((sums * mix) >> shift).astype(np.int64)


def _sigmoid(x):
    import numpy as np

    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedReader:
    """Weights, scoring and training. The last row of each table stands for nothing and stays zero."""

    def __init__(self, seed: int = 0) -> None:
        import numpy as np

        rng = np.random.default_rng(seed)

        def random(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)

        rows = (1 << BUCKET_BITS) + 1
        self.weights = {"word": 0.1 * random(rows, SIZE) * np.sqrt(rows), "char": 0.1 * random(rows, SIZE) * np.sqrt(rows)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way}_in": random(2 * SIZE, 3 * HIDDEN), f"{way}_state": random(HIDDEN, 3 * HIDDEN),
                             f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.weights |= {"attention": random(2 * HIDDEN), "out": random(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["word"][-1] = self.weights["char"][-1] = 0
        self.slopes = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}

    def inputs(self, texts: WindowedTexts):
        """Input of each distinct word, and zeros for the place after a text's end."""
        import numpy as np

        found = np.zeros((texts.n_words + 1, 2 * SIZE), np.float32)
        if texts.n_words:
            found[:-1] = self._inputs_of(texts.word_rows, texts.runs, texts.starts, texts.run_count)
        return found

    def _inputs_of(self, word_rows, runs, starts, run_count):
        import numpy as np

        char = self.weights["char"]
        total = sum(char[r] for r in runs)
        return np.concatenate([self.weights["word"][word_rows], np.add.reduceat(total, starts) / run_count[:, None]], axis=1)

    def _read(self, way: str, inputs, windows):
        """States after each word, and what the gradient needs."""
        import numpy as np

        projected = inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        recurrent = self.weights[f"{way}_state"]
        state = np.zeros((len(windows), HIDDEN), np.float32)
        states, kept = np.empty((WINDOW, len(windows), HIDDEN), np.float32), []
        for t in range(WINDOW) if way == "forward" else range(WINDOW - 1, -1, -1):
            x, h = projected[windows[:, t]], state @ recurrent
            gates = _sigmoid(x[:, :2 * HIDDEN] + h[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + reset * h[:, 2 * HIDDEN:])
            kept.append((t, state, update, reset, new, h[:, 2 * HIDDEN:]))
            state = states[t] = new + update * (state - new)
        return states, kept

    def _attend(self, states, there):
        import numpy as np

        weight = np.exp(np.clip(states @ self.weights["attention"], -30, 30)) * there
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(0)
        return weight, pooled, pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def _scan(self, way: str, projected, windows):
        """The states of :meth:`_read`, with one row for each component, which numpy runs through much faster."""
        import numpy as np

        recurrent, gates = self.weights[f"{way}_state"].T.copy(), 2 * HIDDEN
        states = np.zeros((WINDOW + 1, HIDDEN, windows.shape[1]), projected.dtype)
        order = range(WINDOW) if way == "forward" else range(WINDOW - 1, -1, -1)
        before = WINDOW  # a state of zeros
        for t in order:
            x, h = projected.take(windows[t], axis=1), recurrent @ states[before]
            x[:gates] += h[:gates]
            gate = _sigmoid(x[:gates])
            new = x[gates:]
            new += gate[HIDDEN:] * h[gates:]
            np.tanh(new, out=new)
            np.subtract(states[before], new, out=states[t])
            states[t] *= gate[:HIDDEN]
            states[t] += new
            before = t
        return states[:WINDOW]

    def window_logits(self, texts: WindowedTexts, rows: int = 4096):
        import numpy as np

        inputs, logits = self.inputs(texts), []
        projected = {way: (inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]).T.copy() for way in ("forward", "backward")}
        for i in range(0, len(texts.windows), rows):
            windows = texts.windows[i:i + rows].T.copy()
            states = np.concatenate([self._scan(way, x, windows) for way, x in projected.items()], axis=1)
            weight = np.exp(np.clip(self.weights["attention"] @ states, -30, 30)) * (windows != texts.n_words)
            weight /= np.maximum(weight.sum(0), 1e-9)
            logits.append((weight * (self.weights["out"] @ states)).sum(0) + self.weights["out_bias"][0])
        return np.concatenate(logits) if logits else np.zeros(0, np.float32)

    def scores(self, texts: list[bytes]):
        """Probability of label 1 for each text: that of its most suspicious window."""
        import numpy as np

        found = WindowedTexts(texts)
        return _sigmoid(np.maximum.reduceat(self.window_logits(found), found.first_window[:-1]).astype(np.float64))

    def _step(self, gradients: dict, rate: float) -> None:
        """Adagrad, row by row where only some rows changed."""
        import numpy as np

        for name, (rows, slope) in gradients.items():
            slope = np.clip(slope, -1, 1)
            self.slopes[name][rows] += slope * slope
            self.weights[name][rows] -= rate * slope / np.sqrt(self.slopes[name][rows])
        self.weights["word"][-1] = self.weights["char"][-1] = 0

    def learn(self, texts: WindowedTexts, chosen, labels, rate: float) -> None:
        """One step on some windows, by backpropagation through time."""
        import numpy as np

        windows = texts.windows[chosen]
        used, local = np.unique(windows, return_inverse=True)
        words, local = used[used < texts.n_words], local.reshape(windows.shape)
        sizes = np.diff(np.append(texts.starts, len(texts.runs[0])))[words]
        at = ragged(texts.starts[words], sizes)
        inputs = np.zeros((len(used), 2 * SIZE), np.float32)
        inputs[:len(words)] = self._inputs_of(texts.word_rows[words], [runs[at] for runs in texts.runs],
                                              np.cumsum(sizes) - sizes, texts.run_count[words])
        passes = {way: self._read(way, inputs, local) for way in ("forward", "backward")}
        states = np.concatenate([passes[way][0] for way in passes], axis=2)
        weight, pooled, logit = self._attend(states, (windows != texts.n_words).T.astype(np.float32))
        slope = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        everything = slice(None)
        gradients = {"out": (everything, pooled.T @ slope), "out_bias": (everything, slope.sum(keepdims=True))}
        to_pooled = slope[:, None] * self.weights["out"]
        to_weight = (states * to_pooled).sum(2)
        to_energy = weight * (to_weight - (weight * to_weight).sum(0))
        gradients["attention"] = (everything, np.einsum("tn,tnh->h", to_energy, states))
        to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * self.weights["attention"]
        to_inputs = np.zeros_like(inputs)
        for number, (way, (_, kept)) in enumerate(passes.items()):
            recurrent, to_projected = self.weights[f"{way}_state"], np.zeros((len(used), 3 * HIDDEN), np.float32)
            to_recurrent, back = np.zeros_like(recurrent), np.zeros((len(windows), HIDDEN), np.float32)
            for t, before, update, reset, new, h in reversed(kept):
                back = back + to_states[t][:, number * HIDDEN:(number + 1) * HIDDEN]
                to_new = back * (1 - update) * (1 - new * new)
                to_update = back * (before - new) * update * (1 - update)
                to_reset = to_new * h * reset * (1 - reset)
                to_x = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_h = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                np.add.at(to_projected, local[:, t], to_x)
                to_recurrent += before.T @ to_h
                back = back * update + to_h @ recurrent.T
            gradients[f"{way}_state"] = (everything, to_recurrent)
            gradients[f"{way}_in"] = (everything, inputs.T @ to_projected)
            gradients[f"{way}_bias"] = (everything, to_projected.sum(0))
            to_inputs += to_projected @ self.weights[f"{way}_in"].T
        to_inputs = to_inputs[:len(words)]
        gradients["word"] = self._gathered(texts.word_rows[words], to_inputs[:, :SIZE])
        share = np.repeat(to_inputs[:, SIZE:] / texts.run_count[words][:, None], sizes, axis=0)
        gradients["char"] = self._gathered(np.concatenate([runs[at] for runs in texts.runs]), np.tile(share, (len(texts.runs), 1)))
        self._step(gradients, rate)

    @staticmethod
    def _gathered(rows, slopes):
        import numpy as np

        distinct, own = np.unique(rows, return_inverse=True)
        total = np.zeros((len(distinct), slopes.shape[1]), np.float32)
        np.add.at(total, own, slopes)
        return distinct, total

    def set_first_inputs(self, texts: WindowedTexts, labels) -> None:
        """Start the first component of each input at how much more often label 1 has it than label 0."""
        import numpy as np

        owner = np.repeat(np.arange(len(texts.first_word) - 1), np.diff(texts.first_word))
        pairs = np.unique(owner.astype(np.int64) * texts.n_words + texts.words)
        owner, word = np.divmod(pairs, texts.n_words)
        seen = [np.bincount(word[labels[owner] == y], minlength=texts.n_words) for y in (0, 1)]
        sizes = np.diff(np.append(texts.starts, len(texts.runs[0])))
        for table, rows, counts in (("word", texts.word_rows, seen),
                                    ("char", np.concatenate(texts.runs), [np.tile(np.repeat(s, sizes), len(texts.runs)) for s in seen])):
            none, one = (np.bincount(rows, c, 1 << BUCKET_BITS)[:1 << BUCKET_BITS] for c in counts)
            ratio = np.log((one + 3) / ((labels == 1).sum() + 6)) - np.log((none + 3) / ((labels == 0).sum() + 6))
            self.weights[table][:-1, 0] = np.clip(ratio, -2, 4) / 2


def train(texts: list[bytes], labels, rounds: int = 4, epochs: int = 3, batch: int = 256, rate: float = 0.05, seed: int = 0) -> GatedReader:
    """A text has label 1 if one of its windows does, which one is not known.

    Each round trains on the windows that look most like label 1 so far, one
    of each text, and on random ones of texts with label 0.
    """
    import numpy as np

    labels = np.asarray(labels)
    reader, found, rng = GatedReader(seed), WindowedTexts(texts, TRAINING_STRIDE), np.random.default_rng(seed)
    if not found.n_words or len(np.unique(labels)) < 2:
        reader.weights["out"][:] = 0
        reader.weights["out_bias"][:] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
        return reader
    reader.set_first_inputs(found, labels)
    hint = reader.inputs(found)[:, [0, SIZE]].sum(1)
    suspicion = np.sort(hint[found.windows], axis=1)[:, -3:].sum(1)
    for _ in range(rounds):
        order = np.lexsort((suspicion, found.text_of))
        top = order[found.first_window[1:] - 1]
        clean = np.flatnonzero(labels == 0)
        other = found.first_window[clean] + (rng.random(len(clean)) * np.diff(found.first_window)[clean]).astype(np.int64)
        windows, targets = np.concatenate([top, other]), np.concatenate([labels, np.zeros(len(clean))])
        for _ in range(max(epochs, TRAINING_STEPS * batch // len(windows))):
            for part in np.array_split(rng.permutation(len(windows)), -(-len(windows) // batch)):
                reader.learn(found, windows[part], targets[part], rate)
        suspicion = reader.window_logits(found)
    return reader
