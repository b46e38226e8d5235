"""A character tagger: a bidirectional LSTM whose tags follow a CRF, in numpy.

The network reads every character of a window in both directions; the CRF adds
what each tag likes to follow. Training maximises the likelihood of whole tag
sequences. All arrays hold both directions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CODES = 130


def character_codes(text: str) -> np.ndarray:
    """One code per character: ASCII as it is, but one for all digits and a-z for A-Z; letters of other scripts share one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _ASCII[np.minimum(points, 128)]


_ASCII = np.arange(129, dtype=np.uint8)
_ASCII[ord("0"):ord("9") + 1] = ord("0")
_ASCII[ord("A"):ord("Z") + 1] += 32


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """``into`` and ``again`` feed characters and states to the gates, ``out`` and ``level`` score tags, ``moves`` tag pairs."""

    into: np.ndarray
    again: np.ndarray
    out: np.ndarray
    level: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, tags: int, width: int, rng: np.random.Generator) -> Tagger:
        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        return cls(small(2, CODES, 4 * width), small(2, width, 4 * width), small(2, width, tags), small(tags), small(tags, tags))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.into, self.again, self.out, self.level, self.moves

    def _steps(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Per character from either end: gate values, cell before and after, and state."""
        both, width = (codes, codes[:, ::-1]), self.again.shape[1]
        cell = state = np.zeros((2, len(codes), width), np.float32)
        for t in range(codes.shape[1]):
            gates = np.tanh(np.stack([self.into[d][both[d][:, t]] for d in (0, 1)]) + state @ self.again)
            gates[..., :3 * width] = gates[..., :3 * width] * 0.5 + 0.5
            take, keep, show, new = np.split(gates, 4, -1)
            before, cell = cell, keep * cell + take * new
            state = show * np.tanh(cell)
            yield gates, before, cell, state

    def _scores(self, states: np.ndarray) -> np.ndarray:
        return states[:, 0] @ self.out[0] + states[::-1, 1] @ self.out[1] + self.level

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every row of ``codes``."""
        scores = self._scores(np.stack([state for *_, state in self._steps(codes)]))
        best, came = scores[0], []
        for own in scores[1:]:
            ways = best[:, :, None] + self.moves
            came.append(ways.argmax(1))
            best = ways.max(1) + own
        tags, rows = [best.argmax(1)], np.arange(len(codes))
        for back in reversed(came):
            tags.append(back[rows, tags[-1]])
        return np.stack(tags[::-1], 1)

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gradients of the mean negative log-likelihood of ``tags``, in the order of ``weights``."""
        gates, before, cells, states = (np.stack(x) for x in zip(*self._steps(codes)))
        scores, (rows, length) = self._scores(states), codes.shape
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for own in scores[1:]:
            ahead.append(own + _log_sum(ahead[-1][:, :, None] + self.moves, 1))
        for own in scores[:0:-1]:
            behind.append(_log_sum(self.moves + (own + behind[-1])[:, None], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _log_sum(ahead[-1], 1)
        surplus = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + self.moves + (scores + behind)[1:, :, None] - total[:, None, None]).sum((0, 1))
        surplus[np.arange(length)[:, None], np.arange(rows), tags.T] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)

        pull = np.stack([surplus @ self.out[0].T, surplus[::-1] @ self.out[1].T], 1)
        changes, later, cell_pull = np.empty_like(gates), 0.0, 0.0
        for t in range(length - 1, -1, -1):
            take, keep, show, new = np.split(gates[t], 4, -1)
            shown, state_pull = np.tanh(cells[t]), pull[t] + later
            cell_pull = cell_pull + state_pull * show * (1 - shown ** 2)
            # The first three gates are (tanh + 1) / 2, whose slope is 2 * gate * (1 - gate).
            changes[t] = np.concatenate([cell_pull * new * 2 * take * (1 - take), cell_pull * before[t] * 2 * keep * (1 - keep),
                                         state_pull * shown * 2 * show * (1 - show), cell_pull * take * (1 - new ** 2)], -1)
            later, cell_pull = changes[t] @ self.again.transpose(0, 2, 1), cell_pull * keep
        into, again, out = (np.zeros_like(w) for w in self.weights[:3])
        for d, read in enumerate((codes, codes[:, ::-1])):
            own = changes[:, d].reshape(-1, changes.shape[-1])
            held = np.zeros((len(own), CODES), np.float32)
            held[np.arange(len(own)), read.T.ravel()] = 1
            into[d] = held.T @ own
            again[d] = states[:-1, d].reshape(-1, states.shape[-1]).T @ own[rows:]
            out[d] = states[:, d].reshape(-1, states.shape[-1]).T @ surplus[::1 - 2 * d].reshape(-1, surplus.shape[-1])
        return tuple(g / rows for g in (into, again, out, surplus.sum((0, 1)), pairs))


def train_tagger(codes: np.ndarray, tags: np.ndarray, n_tags: int, width: int = 24, rounds: int = 6, batch: int = 64,
                 rate: float = 0.02, seed: int = 3) -> Tagger:
    """Fits a tagger to rows of equal length by Adam steps that shrink towards the end."""
    rng = np.random.default_rng(seed)
    model = Tagger.fresh(n_tags, width, rng)
    means, squares = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    steps, step = max(1, rounds * -(-len(codes) // batch)), 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(codes)), -(-len(codes) // batch)):
            step += 1
            now = rate * (1 - (step - 1) / steps)
            for w, g, m, s in zip(model.weights, model.slopes(codes[rows], tags[rows]), means, squares):
                g = np.clip(g, -5, 5)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model
