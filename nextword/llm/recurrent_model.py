"""A small gated recurrent language model in numpy.

The next token is predicted from the state in two steps: its class, then the
token within its class (Goodman, "Classes for Fast Maximum Entropy Training",
2001).  Training back-propagates through windows of fixed length, with the
state carried from window to window; scoring carries it through whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
WINDOW = 16
START = 0  # the token that ends a text also stands before it


@dataclass
class Parameters:
    """All weights in one vector; the attributes are views of its parts.

    Frequent tokens are in ``side`` classes of ``side`` tokens each; ``tails``
    further tokens are classes of their own.
    """

    flat: np.ndarray
    side: int
    tails: int

    def __post_init__(self) -> None:
        at = 0
        self.grouped, self.tokens, self.classes = self.side**2, self.side**2 + self.tails, self.side + self.tails
        shapes = {
            "inputs": (self.tokens, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
            "to_class": (HIDDEN, self.classes), "class_bias": (self.classes,), "to_member": (self.side, HIDDEN, self.side), "member_bias": (self.side, self.side),
        }
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    @staticmethod
    def size(side: int, tails: int) -> int:
        return (side**2 + tails) * 3 * HIDDEN + HIDDEN * (3 * HIDDEN + side + tails) + side + tails + side**2 * (HIDDEN + 1)


def initial(counts: np.ndarray, tails: int) -> Parameters:
    """A model that predicts every token by its frequency; ``counts`` are those of a square number of tokens and then of the tails."""
    side = int(np.sqrt(len(counts) - tails))
    rng = np.random.default_rng(1)
    p = Parameters(rng.normal(0, 0.1, Parameters.size(side, tails)).astype(np.float32), side, tails)
    members = (counts[: p.grouped] + 1.0).reshape(side, side)
    p.member_bias[:] = np.log(members / members.sum(axis=1, keepdims=True))
    share = np.concatenate((members.sum(axis=1), counts[p.grouped :] + 1.0))
    p.class_bias[:] = np.log(share / share.sum())
    p.to_class[:] = p.to_member[:] = 0
    return p


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(p: Parameters, state: np.ndarray, token: np.ndarray):
    """The state after ``token``, and what its gradient needs."""
    x, u = p.inputs[token], state @ p.state
    gates = _logistic(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
    return new + keep * (state - new), (state, token, reset, keep, new, u[:, 2 * HIDDEN :])


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities and the logarithm of their sum before scaling.

    States lie between -1 and 1 and weights stay small, so the exponentials fit.
    """
    e = np.exp(np.minimum(logits, 80))
    total = e @ np.ones(e.shape[1], dtype=e.dtype)
    e *= (1 / total)[:, None]
    return e, np.log(total)


def predict(p: Parameters, states: np.ndarray, targets: np.ndarray, slope: Parameters | None = None):
    """Log probability of each target; with ``slope``, adds the loss gradients and returns that of the states too."""
    rows = np.arange(len(targets))
    group = np.where(targets < p.grouped, targets // p.side, targets - p.grouped + p.side)
    logits = states @ p.to_class + p.class_bias
    share, total = _softmax(logits)
    found = logits[rows, group] - total
    back = None
    if slope is not None:
        share[rows, group] -= 1
        slope.to_class += states.T @ share
        slope.class_bias += share.sum(axis=0)
        back = share @ p.to_class.T
    order = np.argsort(group.astype(np.int16), kind="stable")
    cuts = np.searchsorted(group[order], np.arange(p.side + 1))
    for g in range(p.side):
        own = order[cuts[g] : cuts[g + 1]]
        if not len(own):
            continue
        h, member, place = states[own], targets[own] % p.side, np.arange(len(own))
        logits = h @ p.to_member[g] + p.member_bias[g]
        share, total = _softmax(logits)
        found[own] += logits[place, member] - total
        if slope is not None:
            share[place, member] -= 1
            slope.to_member[g] += h.T @ share
            slope.member_bias[g] += share.sum(axis=0)
            back[own] += share @ p.to_member[g].T
    return found, back


def window_gradient(p: Parameters, slope: Parameters, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the gradient of the loss over one window to ``slope``; returns the last state and the log probabilities.

    ``tokens`` has a row for each place and a column for each lane; every row but
    the last is read, and every row but the first predicted.  Nothing flows back
    beyond the window or the start of a text.
    """
    states, saved = [], []
    for token in tokens[:-1]:
        state, cache = step(p, state * (token != START)[:, None], token)
        states.append(state), saved.append(cache)
    found, back = predict(p, np.concatenate(states), tokens[1:].ravel(), slope)
    back = back.reshape(len(states), *state.shape)
    ahead, inputs, read = np.zeros_like(state), [], []
    for t in range(len(states) - 1, -1, -1):
        before, token, reset, keep, new, u = saved[t]
        d = back[t] + ahead
        d_new = d * (1 - keep) * (1 - new * new)
        d_in = np.concatenate((d_new * u * reset * (1 - reset), d * (before - new) * keep * (1 - keep), d_new), axis=1)
        d_state = np.concatenate((d_in[:, : 2 * HIDDEN], d_new * reset), axis=1)
        slope.state += before.T @ d_state
        ahead = (d * keep + d_state @ p.state.T) * (token != START)[:, None]
        inputs.append(d_in), read.append(token)
    _add_rows(slope.inputs, np.concatenate(read), np.concatenate(inputs))
    return state, found


def train(p: Parameters, stream: np.ndarray, rate: float = 0.01) -> None:
    """One pass over a stream of texts, each ended by START, in parallel lanes; changes ``p``.

    Every window gives one update (Adam).  The state is cleared between texts.
    """
    lanes = int(np.clip(len(stream) // (WINDOW * 300), 8, 512))
    length = (len(stream) - 1) // lanes
    if length < 1:
        return
    at = np.arange(lanes) * length
    slope = Parameters(np.zeros_like(p.flat), p.side, p.tails)
    mean, spread = np.zeros_like(p.flat), np.zeros_like(p.flat)
    state = np.zeros((lanes, HIDDEN), dtype=np.float32)
    for number, first in enumerate(range(0, length, WINDOW), 1):
        slope.flat[:] = 0
        places = np.arange(first, min(first + WINDOW, length) + 1)
        state, found = window_gradient(p, slope, state, stream[at + places[:, None]])
        g = slope.flat / len(found)
        mean += 0.1 * (g - mean)
        spread += 0.01 * (g * g - spread)
        p.flat -= rate * min(1.0, number / 20) * (mean / (1 - 0.9**number)) / (np.sqrt(spread / (1 - 0.99**number)) + 1e-6)


def _add_rows(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    order = np.argsort(at.astype(np.int16) if len(out) < 2**15 else at, kind="stable")  # short numbers sort faster
    at = at[order]
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    out[at[first]] += np.add.reduceat(rows[order], first, axis=0)


def score(p: Parameters, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of every text; ``tokens`` holds the texts one after the other, each ended by START."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    total = np.zeros(len(lengths))
    state = np.zeros((len(lengths), HIDDEN), dtype=np.float32)
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(longest + 1), "left")  # texts longer than this
    states, owners, targets, held = [], [], [], 0
    for t in range(longest):
        n = int(alive[t])
        token = tokens[starts[:n] + t - 1] if t else np.full(n, START)
        state, _ = step(p, state[:n], token)
        states.append(state), owners.append(np.arange(n)), targets.append(tokens[starts[:n] + t])
        held += n
        if held > 50_000 or t == longest - 1:  # the output layer takes many windows at once
            found, _ = predict(p, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), found, minlength=len(total))
            states, owners, targets, held = [], [], [], 0
    out = np.empty(len(total))
    out[order] = total
    return out
