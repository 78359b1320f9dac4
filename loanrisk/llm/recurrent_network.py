"""A small gated recurrent language model in NumPy with a class-factored output.

The vocabulary is ordered by frequency and cut into classes of equal size.  The
probability of a token is that of its class times that of the token within it, so that
neither training nor scoring touches the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CLASS_SIZE = 32
EMBEDDING, HIDDEN = 16, 16
WINDOW = 16
BATCH = 256
LEARNING_RATE = 0.01
SCORED_TOGETHER = 256
SCORED_WINDOW = 64


def new_weights(frequencies: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights that start as the frequency model: only the output biases know anything yet."""
    rng = np.random.default_rng(seed)
    share = (frequencies.reshape(-1, CLASS_SIZE) + 1e-6) / (frequencies.sum() + 1e-6)
    classes = share.sum(axis=1)
    n = len(classes)
    weights = {
        "embedding": rng.normal(0, 0.3, (n * CLASS_SIZE, EMBEDDING)), "inward": rng.normal(0, EMBEDDING ** -0.5, (EMBEDDING, 3 * HIDDEN)),
        "recurrent": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)), "gate_bias": np.r_[np.ones(HIDDEN), np.zeros(2 * HIDDEN)],
        "class_out": np.zeros((HIDDEN, n)), "class_bias": np.log(classes), "word_out": np.zeros((n, HIDDEN, CLASS_SIZE)),
        "word_bias": np.log(share / classes[:, None]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(hidden: np.ndarray, inward: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: gates are, in order, keep, reset and candidate."""
    own = hidden @ recurrent
    gates = _sigmoid(inward[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(inward[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
    return new + keep * (hidden - new), keep, reset, new, own[:, 2 * HIDDEN:]


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of logits and their row sums.

    States lie between -1 and 1 and the biases start as log shares, so logits stay far from overflow.
    """
    e = np.exp(logits)
    return e, e @ np.ones(e.shape[1], e.dtype)


def _by_class(targets: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The places of the targets of each class that occurs."""
    classes = (targets // CLASS_SIZE).astype(np.uint16)
    order = np.argsort(classes, kind="stable")
    edges = np.flatnonzero(np.diff(classes[order])) + 1
    return [(int(classes[part[0]]), part) for part in np.split(order, edges)] if len(order) else []


def log_probabilities(weights: dict[str, np.ndarray], hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target after its hidden state."""
    logits = hidden @ weights["class_out"]
    logits += weights["class_bias"]
    out = logits[np.arange(len(targets)), targets // CLASS_SIZE]
    norm = _exponentials(logits)[1]
    for c, places in _by_class(targets):
        logits = hidden[places] @ weights["word_out"][c]
        logits += weights["word_bias"][c]
        out[places] += logits[np.arange(len(places)), targets[places] % CLASS_SIZE]
        norm[places] *= _exponentials(logits)[1]
    return out - np.log(norm)


def _output_slopes(weights: dict[str, np.ndarray], hidden: np.ndarray, targets: np.ndarray,
                   slopes: dict[str, np.ndarray]) -> np.ndarray:
    """Add the slopes of the mean negative log probability to ``slopes``; returns those of the hidden states."""
    n, ones = np.float32(len(targets)), np.ones(len(targets), np.float32)

    def errors(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        error, norm = _exponentials(logits)
        error *= (1 / (n * norm))[:, None]
        error[np.arange(len(wanted)), wanted] -= 1 / n
        return error

    error = errors(hidden @ weights["class_out"] + weights["class_bias"], targets // CLASS_SIZE)
    slopes["class_out"] += hidden.T @ error
    slopes["class_bias"] += ones @ error
    back = error @ weights["class_out"].T
    places = targets % CLASS_SIZE
    for c, rows in _by_class(targets):
        own = hidden[rows]
        error = errors(own @ weights["word_out"][c] + weights["word_bias"][c], places[rows])
        slopes["word_out"][c] += own.T @ error
        slopes["word_bias"][c] += ones[:len(rows)] @ error
        back[rows] += error @ weights["word_out"][c].T
    return back


def window_slopes(weights: dict[str, np.ndarray], tokens: np.ndarray, hidden: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Slopes by backpropagation through one window, and the hidden state after it.

    ``tokens`` has a column per text, the token before the window first; -1 marks what is past a text's end.
    """
    before, targets = np.maximum(tokens[:-1], 0), tokens[1:]
    slopes = {name: np.zeros_like(value) for name, value in weights.items()}
    embedded = weights["embedding"][before]
    inward = embedded @ weights["inward"] + weights["gate_bias"]
    states, kept = np.empty((len(tokens), *hidden.shape), np.float32), []
    states[0] = hidden
    for t in range(len(targets)):
        states[t + 1], *gates = _step(states[t], inward[t], weights["recurrent"])
        kept.append(gates)
    real = targets >= 0
    back = np.zeros((*targets.shape, HIDDEN), np.float32)
    if real.all():
        back = _output_slopes(weights, states[1:].reshape(-1, HIDDEN), targets.ravel(), slopes).reshape(back.shape)
    elif real.any():
        back[real] = _output_slopes(weights, states[1:][real], targets[real], slopes)
    own_slopes, inward_slopes = np.empty_like(inward), np.empty_like(inward)
    carried = np.zeros_like(hidden)
    for t in range(len(targets) - 1, -1, -1):
        keep, reset, new, own = kept[t]
        carried += back[t]
        new_slope = carried * (1 - keep) * (1 - new * new)
        gates, step = inward_slopes[t], own_slopes[t]
        gates[:, :HIDDEN] = carried * (states[t] - new) * keep * (1 - keep)
        gates[:, HIDDEN:2 * HIDDEN] = new_slope * own * reset * (1 - reset)
        gates[:, 2 * HIDDEN:] = new_slope
        step[:, :2 * HIDDEN] = gates[:, :2 * HIDDEN]
        step[:, 2 * HIDDEN:] = new_slope * reset
        carried = carried * keep + step @ weights["recurrent"].T
    flat = inward_slopes.reshape(-1, 3 * HIDDEN)
    slopes["recurrent"] = states[:-1].reshape(-1, HIDDEN).T @ own_slopes.reshape(-1, 3 * HIDDEN)
    slopes["gate_bias"] = flat.sum(axis=0)
    slopes["inward"] = embedded.reshape(-1, EMBEDDING).T @ flat
    np.add.at(slopes["embedding"], before.ravel(), flat @ weights["inward"].T)
    return slopes, states[-1]


class Trainer:
    """Adam steps over whole texts of tokens; batches may follow each other, and the optimiser goes on.

    The hidden state is carried from window to window of a text, slopes are not.
    """

    def __init__(self, weights: dict[str, np.ndarray], seed: int = 0):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps, self._random = 0, np.random.default_rng(seed)

    def _descend(self, slopes: dict[str, np.ndarray], share: float) -> None:
        self._steps += 1
        rate = np.float32(LEARNING_RATE * (1 - 0.99 ** self._steps) ** 0.5 / (1 - 0.9 ** self._steps))
        for name, slope in slopes.items():
            slope *= np.float32(share)
            mean, square = self._mean[name], self._square[name]
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope * slope - square)
            self.weights[name] -= rate * mean / (np.sqrt(square) + np.float32(1e-6))

    def learn(self, runs: Sequence[np.ndarray]) -> None:
        """One pass over ``runs``, each a text after the token before it.

        ``BATCH`` texts are learnt from side by side; where one ends, the next takes its place.
        """
        lengths, flat = np.array([len(run) for run in runs], np.int64), np.concatenate(runs)
        ends = np.cumsum(lengths)
        order = self._random.permutation(len(runs))
        # Texts that take a large part of the pass come first, so that they don't go on alone at its end.
        order = order[np.argsort(4 * BATCH * lengths[order] <= lengths.sum(), kind="stable")]
        full = WINDOW * min(BATCH, len(runs))
        at, last, hidden = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, HIDDEN), np.float32)
        taken = 0
        while True:
            going = at < last
            new = order[taken:taken + BATCH - int(going.sum())]
            taken += len(new)
            at, last = np.r_[at[going], (ends - lengths)[new]], np.r_[last[going], ends[new] - 1]
            hidden = np.concatenate([hidden[going], np.zeros((len(new), HIDDEN), np.float32)])
            if not len(at):
                return
            window = WINDOW * min(8, max(1, BATCH // len(at)))  # longer ones where few texts are left
            places = at + np.arange(window + 1)[:, None]
            tokens = np.where(places <= last, flat[np.minimum(places, len(flat) - 1)], -1)
            slopes, hidden = window_slopes(self.weights, tokens, hidden)
            at = at + window
            # Every word weighs the same, also where few texts are left.
            self._descend(slopes, (tokens[1:] >= 0).sum() / full)


def score(weights: dict[str, np.ndarray], texts: Sequence[np.ndarray], first: int) -> np.ndarray:
    """Natural log probability of each whole text of tokens, ``first`` being the token before it.

    Texts of similar length go together, window by window, each with its own hidden state.
    """
    table = weights["embedding"] @ weights["inward"] + weights["gate_bias"]
    lengths = np.array([len(t) for t in texts], np.int64)
    totals, order = np.zeros(len(texts)), np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), SCORED_TOGETHER):
        chosen = order[start:start + SCORED_TOGETHER]
        hidden, last = np.zeros((len(chosen), HIDDEN), np.float32), np.full(len(chosen), first)
        for at in range(0, int(lengths[chosen[0]]), SCORED_WINDOW):
            chosen = chosen[:int((lengths[chosen] > at).sum())]
            ends = np.minimum(lengths[chosen] - at, SCORED_WINDOW)
            tokens = np.full((ends[0], len(chosen)), -1)
            for column, k in enumerate(chosen.tolist()):
                tokens[:ends[column], column] = texts[k][at:at + SCORED_WINDOW]
            hidden, last, states = hidden[:len(chosen)], last[:len(chosen)], []
            for row in tokens:
                hidden = _step(hidden, table[last], weights["recurrent"])[0]
                states.append(hidden)
                last = row
            real = tokens >= 0
            logs = np.zeros(tokens.shape)
            logs[real] = log_probabilities(weights, np.stack(states)[real], tokens[real])
            totals[chosen] += logs.sum(axis=0)
    return totals
