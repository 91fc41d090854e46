"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. Each word has two inputs from one embedding table: a row for the word
itself, and rows for pieces of its characters, from its beginning and from all over it. So new forms
of a known stem are understood, and disguised or joined words too. Punctuation only separates words.
A text is as bad as its worst window.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm import words

TABLE_ROWS, WIDTH, HIDDEN = 1 << 15, 16, 8
LEADING_BYTES = (3, 4, 5, 6, 7)
# Pieces of four bytes, spread evenly from the first to the last; words of up to nine bytes have all of theirs.
PIECES, PIECE_BYTES = 6, 4
FEATURES = 1 + len(LEADING_BYTES) + PIECES
WINDOW, STEP = 32, 16  # words
# Share of words hidden in training, so that no single rare word explains a label.
HIDDEN_WORDS = 0.3

Weights = dict[str, np.ndarray]


def split(offsets: np.ndarray, data: np.ndarray) -> words.Words:
    """Words as the network reads them: letters, digits and characters outside ASCII, A-Z in lower case."""
    return words.split(offsets, data, lower=True, gaps=words.PUNCTUATION)


def word_rows(found: words.Words) -> np.ndarray:
    """Rows of the embedding table for each word; row 0 is kept for the space after a text and for missing pieces."""
    padded = np.zeros(len(found.data) + 8, np.uint8)
    padded[:len(found.data)] = found.data
    eight = np.ndarray((len(found.data) + 1,), "<u8", padded, strides=(1,))
    sizes = found.ends - found.starts
    keys = [found.hashes()]
    keys += [words.scramble((eight[found.starts] & words.MASKS[np.minimum(sizes, n)]) + np.uint64(n << 56))
             for n in LEADING_BYTES]
    last = np.maximum(sizes - PIECE_BYTES, 0)
    places = [i * last // (PIECES - 1) for i in range(PIECES)]
    pieces = [words.scramble((eight[found.starts + place] & words.MASKS[np.minimum(sizes, PIECE_BYTES)]) + np.uint64(9 << 56))
              for place in places]
    rows = (np.stack(keys + pieces, axis=1) % np.uint64(TABLE_ROWS - 1)).astype(np.int32) + 1
    for i in range(1, PIECES):  # a short word's pieces count once
        rows[places[i] == places[i - 1], len(keys) + i] = 0
    return rows


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every window; each text without words has one empty window."""
    sizes = np.diff(first)
    count = np.maximum(1, -(-(sizes - STEP) // STEP))
    text = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = first[:-1][text] + step * STEP
    return text, start, np.minimum(start + WINDOW, first[1:][text])


def new_weights(seed: int = 3) -> Weights:
    random = np.random.default_rng(seed)

    def drawn(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    gates = 3 * HIDDEN
    return {"table": drawn(TABLE_ROWS, WIDTH, scale=0.01), "into": drawn(2, WIDTH, gates, scale=WIDTH ** -0.5),
            "shift": np.zeros((2, 1, gates), np.float32), "state": drawn(2, HIDDEN, gates, scale=HIDDEN ** -0.5),
            "look": drawn(2 * HIDDEN, scale=0.1), "out": drawn(2 * HIDDEN, scale=0.3), "bias": np.full(1, -2, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(weights: Weights, inputs: np.ndarray, places: np.ndarray, side: int, keep: list | None) -> np.ndarray:
    """Hidden states (step, window, unit) of one direction over ``inputs[places]``."""
    h = np.zeros((places.shape[1], HIDDEN), np.float32)
    states = np.empty((*places.shape, HIDDEN), np.float32)
    for t in range(WINDOW) if side == 0 else reversed(range(WINDOW)):
        x, u = inputs[places[t]], h @ weights["state"][side]
        gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((t, h, z, r, c, u[:, 2 * HIDDEN:]))
        h = states[t] = c + z * (h - c)
    return states


def _pool(weights: Weights, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the filled steps, the pooled state and the logit of each window."""
    share = np.exp(np.clip(states @ weights["look"], -30, 30)) * filled
    share /= np.maximum(share.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return share, pooled, pooled @ weights["out"] + weights["bias"][0]


def _places(start: np.ndarray, end: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < end, at, blank), (at < end).astype(np.float32)


def window_logits(weights: Weights, rows: np.ndarray, first: np.ndarray, at_once: int = 4096) -> tuple[np.ndarray, ...]:
    """Text, first word, end and logit of every window."""
    x = np.zeros((len(rows) + 1, WIDTH), np.float32)
    for column in rows.T:
        x[:-1] += weights["table"][column] * (column > 0)[:, None]
    inputs = [x @ weights["into"][side] + weights["shift"][side] for side in (0, 1)]
    text, start, end = windows(first)
    logit = np.empty(len(text), np.float32)
    for a in range(0, len(text), at_once):
        places, filled = _places(start[a:a + at_once], end[a:a + at_once], len(rows))
        states = np.concatenate([_read(weights, inputs[side], places, side, None) for side in (0, 1)], axis=2)
        logit[a:a + at_once] = _pool(weights, states, filled)[2]
    return text, start, end, logit


def score(weights: Weights, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Chance of the label for each text: that of its highest window."""
    text, _, _, logit = window_logits(weights, rows, first)
    return _sigmoid(np.maximum.reduceat(logit, np.searchsorted(text, np.arange(len(first) - 1))).astype(float))


def _forward(weights: Weights, rows: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
    """Word vectors, states, attention, pooled states and logits of windows given as table rows."""
    filled = (rows[:, :, 0] > 0).T.astype(np.float32)
    x = (weights["table"][rows] * (rows > 0)[..., None]).sum(axis=2).reshape(-1, WIDTH)
    places = np.arange(len(x)).reshape(-1, WINDOW).T
    states = np.concatenate([_read(weights, x @ weights["into"][side] + weights["shift"][side], places, side,
                                   kept[side] if kept else None) for side in (0, 1)], axis=2)
    return x, places, states, *_pool(weights, states, filled)


def gradients(weights: Weights, rows: np.ndarray, text: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss of a batch and its gradients.

    ``rows`` holds (window, word, feature) table rows, ``text`` each window's position in
    ``labels``. The odds of a text are the sum of its windows' odds.
    """
    kept: tuple[list, list] = [], []
    x, places, states, share, pooled, logit = _forward(weights, rows, kept)
    odds = np.exp(np.clip(logit, -30, 30))
    total = np.bincount(text, odds, len(labels))
    chance = total / (1 + total)
    loss = -np.log(np.where(labels == 1, chance, 1 - chance) + 1e-9).mean()

    d_logit = ((chance - labels)[text] * odds / total[text] / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * weights["out"]
    d_share = np.einsum("tnh,nh->tn", states, d_pooled)
    d_look = share * (d_share - (share * d_share).sum(axis=0))
    d_states = share[..., None] * d_pooled + d_look[..., None] * weights["look"]
    out = {name: np.zeros_like(value) for name, value in weights.items()}
    out |= {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True), "look": np.einsum("tn,tnh->h", d_look, states)}
    d_x = np.zeros_like(x)
    for side in (0, 1):
        d_inputs, d_h = np.empty((len(x), 3 * HIDDEN), x.dtype), np.zeros((len(rows), HIDDEN), x.dtype)
        for t, h, z, r, c, u in reversed(kept[side]):
            d_h = d_h + d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
            d_c = d_h * (1 - z) * (1 - c * c)
            d_z, d_r = d_h * (h - c) * z * (1 - z), d_c * u * r * (1 - r)
            d_inputs[places[t]] = np.concatenate([d_z, d_r, d_c], axis=1)
            d_u = np.concatenate([d_z, d_r, d_c * r], axis=1)
            out["state"][side] += h.T @ d_u
            d_h = d_h * z + d_u @ weights["state"][side].T
        out["into"][side], out["shift"][side] = x.T @ d_inputs, d_inputs.sum(axis=0)
        d_x += d_inputs @ weights["into"][side].T
    used = rows.reshape(-1)
    for unit in range(WIDTH):
        out["table"][:, unit] = np.bincount(used, np.repeat(d_x[:, unit], rows.shape[2]), TABLE_ROWS)
    out["table"][0] = 0
    return float(loss), out


class Trainer:
    """Adam over batches of texts. Steps on the table are damped where its gradients are small, as for words seen once."""

    def __init__(self, rate: float = 0.01, batch: int = 64):
        self.weights, self.random, self.rate, self.batch, self.done = new_weights(), np.random.default_rng(5), rate, batch, 0
        self.first, self.second = ({name: np.zeros_like(value) for name, value in self.weights.items()} for _ in range(2))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, steps: int) -> None:
        """Go over all texts, each some windows as (window, word, feature) table rows, for at least ``steps`` steps."""
        stop = self.done + steps
        while texts and self.done < stop:
            order = self.random.permutation(len(texts))
            for a in range(0, len(order), self.batch):
                some = order[a:a + self.batch]
                text = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
                rows = np.concatenate([texts[i] for i in some]).astype(np.int32)
                rows *= self.random.random((*rows.shape[:2], 1)) > HIDDEN_WORDS
                self._step(gradients(self.weights, rows, text, labels[some])[1])

    def _step(self, slope: Weights) -> None:
        self.done += 1
        pace = self.rate * (1 - 0.998 ** self.done) ** 0.5 / (1 - 0.9 ** self.done)
        for name, value in self.weights.items():
            self.first[name] += 0.1 * (slope[name] - self.first[name])
            self.second[name] += 0.002 * (slope[name] ** 2 - self.second[name])
            value -= pace * self.first[name] / (np.sqrt(self.second[name]) + (1e-3 if name == "table" else 1e-8))
