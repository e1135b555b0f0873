"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Small enough to train in seconds. Windows of equal length are processed side by side.
"""

from __future__ import annotations

import numpy as np

# Characters share few codes: letters of either case, one for each other ASCII sign, one for the rest.
CODES = 96


def codes(text: str) -> np.ndarray:
    """Character codes of a text: ASCII as it is (A-Z as a-z), other letters as ``a``, the rest as one sign."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    upper = (points >= 65) & (points <= 90)
    out = np.where(upper, points + 32, points)
    out = np.where(points >= 192, 97, np.where((points < 32) | (points > 126), 127, out))
    return np.minimum(out - 32, CODES - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class Tagger:
    """Parameters and passes. Arrays run over time first: (length, windows, units)."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        self.tags, self.hidden = tags, hidden
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": draw(tags, tags)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(CODES, 4 * hidden), f"rec_{way}": draw(hidden, 4 * hidden)}
            self.p[f"in_{way}"][:, hidden : 2 * hidden] += 1

    def _run(self, x: np.ndarray, way: str, keep: bool):
        n, size = x.shape[1], self.hidden
        table, rec = self.p[f"in_{way}"], self.p[f"rec_{way}"]
        h = c = np.zeros((n, size), np.float32)
        states, kept = np.empty((len(x), n, size), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = table[x[t]] + h @ rec
            gates = _sigmoid(z[:, : 3 * size])
            i, f, o, g = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :], np.tanh(z[:, 3 * size :])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep:
                kept.append((t, i, f, o, g, before, squashed, last))
        return states, kept

    def scores(self, x: np.ndarray, keep: bool = False):
        forward, backward = self._run(x, "f", keep), self._run(x, "b", keep)
        both = np.concatenate([forward[0], backward[0]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, forward[1], backward[1]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window (Viterbi)."""
        emit = self.scores(x)[0]
        best, back = emit[0], []
        for e in emit[1:]:
            options = best[:, :, None] + self.p["moves"]
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + e
        path = [best.argmax(axis=1)]
        for b in reversed(back):
            path.append(b[np.arange(len(b)), path[-1]])
        return np.stack(path[::-1])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``y``."""
        emit, both, *kept = self.scores(x, keep=True)
        length, n, tags = emit.shape
        moves, rows = self.p["moves"], np.arange(n)

        def total(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, after = [emit[0]], [np.zeros((n, tags), np.float32)]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + moves, 1) + emit[t])
            after.append(total(moves + (emit[-t] + after[-1])[:, None, :], 2))
        after.reverse()
        whole = total(ahead[-1], 1)[:, None]
        d_emit = np.exp(np.stack(ahead) + np.stack(after) - whole)
        d_moves = np.zeros_like(moves)
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + moves + (emit[t] + after[t])[:, None, :] - whole[:, :, None]
            d_moves += np.exp(pair).sum(axis=0)
            np.subtract.at(d_moves, (y[t - 1], y[t]), 1)
        for t in range(length):
            d_emit[t, rows, y[t]] -= 1
        d_emit /= n
        grads = {"moves": d_moves / n, "bias": d_emit.sum(axis=(0, 1)), "out": np.einsum("tnh,tnk->hk", both, d_emit)}
        d_both = d_emit @ self.p["out"].T
        size, which = self.hidden, np.eye(CODES, dtype=np.float32)[x]
        for way, steps, d_states in (("f", kept[0], d_both[:, :, :size]), ("b", kept[1], d_both[:, :, size:])):
            rec = self.p[f"rec_{way}"]
            g_in, g_rec = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(rec)
            dh = dc = np.zeros((n, size), np.float32)
            for t, i, f, o, g, before, squashed, last in reversed(steps):
                dh = dh + d_states[t]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate(
                    [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                g_in += which[t].T @ dz
                g_rec += last.T @ dz
                dh, dc = dz @ rec.T, dc * f
            grads |= {f"in_{way}": g_in, f"rec_{way}": g_rec}
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.01, seed: int = 9) -> Tagger:
        """Adam over random batches of windows; the rate falls to a tenth."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in "ab")
        for step in range(1, rounds + 1):
            own = rng.integers(0, x.shape[1], batch)
            for k, g in self.gradients(x[:, own], y[:, own]).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                fixed = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
                self.p[k] -= (rate * (1 - 0.9 * step / rounds) * fixed[0] / (np.sqrt(fixed[1]) + 1e-6)).astype(np.float32)
        return self
