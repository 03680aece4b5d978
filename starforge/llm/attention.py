"""A small causal self-attention model in numpy."""

from __future__ import annotations

import numpy as np

from starforge.llm.features import Adam

WIDTH, CONTEXT, STEP = 16, 32, 20


def causal_mask() -> np.ndarray:
    return np.where(np.tri(CONTEXT, dtype=bool), 0, -1e9).astype(np.float32)


class Attention:
    """Predicts the class of the next token from up to ``CONTEXT`` tokens.

    The weights are one flat array, so that copies trained on parts of the data can be
    averaged. Untrained, the model returns the class frequencies it was given.
    """

    def __init__(self, n_classes: int, flat: np.ndarray) -> None:
        self.n_classes, self.flat = n_classes, flat.astype(np.float32)
        shapes = [(n_classes + 1, WIDTH), (CONTEXT, WIDTH), *[(WIDTH, WIDTH)] * 3, (WIDTH, n_classes), (n_classes,)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        self.weights = [part.reshape(s) for part, s in zip(np.split(self.flat, ends[:-1]), shapes)]

    @classmethod
    def untrained(cls, frequency: np.ndarray) -> Attention:
        n = len(frequency)
        random = np.random.default_rng(5)
        body = random.normal(0, 0.25, (n + 1 + CONTEXT + 3 * WIDTH) * WIDTH)
        return cls(n, np.concatenate([body, np.zeros(WIDTH * n), np.log(np.maximum(frequency, 1e-9))]))

    def hidden(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """States for windows of preceding classes, and what a training step needs again."""
        embed, place, query, key, value, _, _ = self.weights
        x = embed[before] + place
        q, k, v = x @ query, x @ key, x @ value
        weight = q @ k.transpose(0, 2, 1)
        weight *= np.float32(WIDTH ** -0.5)
        weight += causal_mask()
        weight -= weight.max(2, keepdims=True)
        np.exp(weight, out=weight)
        weight /= weight.sum(2, keepdims=True)
        return x + weight @ v, x, q, k, v, weight

    def log_probabilities(self, before: np.ndarray, scored: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of the probability of ``target`` at the ``scored`` places."""
        logits = self.hidden(before)[0][scored] @ self.weights[5]
        logits += self.weights[6]
        chosen = logits[np.arange(len(target)), target]
        top = logits.max(1, keepdims=True)
        logits -= top
        np.exp(logits, out=logits)
        return chosen - top[:, 0] - np.log(logits.sum(1))

    def train(self, before: np.ndarray, target: np.ndarray, batch: int = 64, rate: float = 0.005) -> None:
        """One pass over windows; ``target`` is negative where a window has ended."""
        embed, place, query, key, value, out, bias = self.weights
        adam = Adam(self.weights, rate)
        for at in range(0, len(before), batch):
            b, t = before[at:at + batch], target[at:at + batch]
            h, x, q, k, v, weight = self.hidden(b)
            error = h @ out + bias
            error = np.exp(error - error.max(2, keepdims=True))
            error /= error.sum(2, keepdims=True)
            np.put_along_axis(error, np.maximum(t, 0)[..., None], np.take_along_axis(error, np.maximum(t, 0)[..., None], 2) - 1, 2)
            error *= ((t >= 0) / max(np.count_nonzero(t >= 0), 1))[..., None]
            dh = error @ out.T
            dweight = dh @ v.transpose(0, 2, 1)
            dscore = weight * (dweight - (dweight * weight).sum(2, keepdims=True)) * WIDTH ** -0.5
            dq, dk, dv = dscore @ k, dscore.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ dh
            dx = dh + dq @ query.T + dk @ key.T + dv @ value.T
            dembed = np.zeros(embed.shape)
            np.add.at(dembed, b, dx)
            over = lambda a, c: np.einsum("blw,blv->wv", a, c, optimize=True)
            adam.update([dembed, dx.sum(0), over(x, dq), over(x, dk), over(x, dv), over(h, error), error.sum((0, 1))])


def score_sequences(model: Attention, classes: np.ndarray, lengths: np.ndarray, batch: int = 256) -> np.ndarray:
    """Sum of log probabilities of each sequence.

    Windows start every ``STEP`` tokens. A sequence's first window scores all its tokens, each
    later one only its last ``STEP``, so every token is scored once and sees some before it.
    """
    begin = np.cumsum(lengths) - lengths
    windows = 1 + np.maximum(0, -(-(lengths - CONTEXT) // STEP))
    sequence = np.repeat(np.arange(len(lengths)), windows)
    number = np.arange(len(sequence)) - np.repeat(np.cumsum(windows) - windows, windows)
    total = np.zeros(len(lengths))
    before = np.concatenate([[model.n_classes], classes])
    for at in range(0, len(sequence), batch):
        own, n = sequence[at:at + batch], number[at:at + batch]
        place = n[:, None] * STEP + np.arange(CONTEXT)
        scored = (place < lengths[own][:, None]) & ((n[:, None] == 0) | (np.arange(CONTEXT) >= CONTEXT - STEP))
        index = np.minimum(begin[own][:, None] + place, len(classes) - 1)
        seen = np.where(place == 0, model.n_classes, before[index])
        found = model.log_probabilities(seen, scored, classes[index[scored]])
        total += np.bincount(np.broadcast_to(own[:, None], scored.shape)[scored], found, minlength=len(total))
    return total
