"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are tagged in overlapping windows. Each character takes its tag from the window in which it
lies furthest from the edges, and spans are read from the tags of the whole text.
"""

from __future__ import annotations

import numpy as np

# ASCII characters stand for themselves; one code each for other letters and for all the rest.
N_CODES = 130
WINDOW, OVERLAP = 96, 32


def char_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Tags 0 (outside), and for kind k 2k+1 (first character) and 2k+2 (inside)."""

    def __init__(self, kinds: int, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * kinds + 1
        shapes = {
            "x0": (N_CODES, 4 * hidden), "x1": (N_CODES, 4 * hidden), "h0": (hidden, 4 * hidden), "h1": (hidden, 4 * hidden),
            "out": (2 * hidden, self.tags), "bias": (self.tags,), "moves": (self.tags, self.tags),
        }
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        # An inside tag follows only its own kind.
        self._allowed = np.zeros((self.tags, self.tags), np.float32)
        for tag in range(2, self.tags, 2):
            self._allowed[:, tag] = -1e4
            self._allowed[[tag - 1, tag], tag] = 0

    def _lstm(self, codes: np.ndarray, side: int) -> list[tuple]:
        """Gates, cell and output at each step over (windows, characters)."""
        h = c = np.zeros((len(codes), self.hidden), np.float32)
        wx, wh, n, steps = self.weights[f"x{side}"], self.weights[f"h{side}"], self.hidden, []
        for t in range(codes.shape[1]):
            z = wx[codes[:, t]] + h @ wh
            # One tanh for all gates: a sigmoid is a tanh of half its input, moved to (0, 1).
            z[:, : 3 * n] *= 0.5
            np.tanh(z, out=z)
            z[:, : 3 * n] = 0.5 * z[:, : 3 * n] + 0.5
            before, hidden_before = c, h
            c = z[:, n : 2 * n] * c + z[:, :n] * z[:, 3 * n :]
            squashed = np.tanh(c)
            h = z[:, 2 * n : 3 * n] * squashed
            steps.append((z, before, hidden_before, squashed, h))
        return steps

    def _emissions(self, codes: np.ndarray):
        ahead, back = self._lstm(codes, 0), self._lstm(codes[:, ::-1], 1)[::-1]
        states = np.stack([np.concatenate((a[4], b[4]), axis=1) for a, b in zip(ahead, back)], axis=1)
        return states @ self.weights["out"] + self.weights["bias"], states, ahead, back

    def _lstm_gradients(self, codes: np.ndarray, steps: list[tuple], d_out: np.ndarray, side: int) -> dict[str, np.ndarray]:
        wh, n = self.weights[f"h{side}"], self.hidden
        dx, dh_weights = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(wh)
        dh = dc = np.zeros((len(codes), n), np.float32)
        for t in range(codes.shape[1] - 1, -1, -1):
            z, c_before, h_before, squashed, _ = steps[t]
            i, f, o, g = z[:, :n], z[:, n : 2 * n], z[:, 2 * n : 3 * n], z[:, 3 * n :]
            dh = dh + d_out[:, t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate((dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1)
            np.add.at(dx, codes[:, t], dz)
            dh_weights += h_before.T @ dz
            dh, dc = dz @ wh.T, dc * f
        return {f"x{side}": dx, f"h{side}": dh_weights}

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags of some windows, and its gradients."""
        scores, states, ahead, back = self._emissions(codes)
        moves, (n, length) = self.weights["moves"] + self._allowed, codes.shape
        forward, backward = [scores[:, 0]], [np.zeros((n, self.tags), np.float32)]
        for t in range(1, length):
            forward.append(_log_sum(forward[-1][:, :, None] + moves, 1) + scores[:, t])
            backward.append(_log_sum(moves + (scores[:, length - t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        total = _log_sum(forward[-1], 1)
        d_scores = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None])
        rows = np.arange(n)
        loss = total - scores[rows[:, None], np.arange(length), tags].sum(1) - moves[tags[:, :-1], tags[:, 1:]].sum(1)
        d_moves = np.zeros_like(moves)
        for t in range(1, length):
            both = forward[t - 1][:, :, None] + moves + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None]
            d_moves += np.exp(both).sum(0)
        np.add.at(d_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        np.add.at(d_scores, (rows[:, None], np.arange(length), tags), -1)
        d_states = d_scores @ self.weights["out"].T
        found = {
            "moves": d_moves, "bias": d_scores.sum((0, 1)),
            "out": np.tensordot(states, d_scores, ((0, 1), (0, 1))),
            **self._lstm_gradients(codes, ahead, d_states[:, :, : self.hidden], 0),
            **self._lstm_gradients(codes[:, ::-1], back[::-1], d_states[:, ::-1, self.hidden :], 1),
        }
        return float(loss.mean()), {k: g / n for k, g in found.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Adam over random batches of windows. Returns the last batch's loss."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            some = rng.integers(0, len(codes), batch)
            loss, gradients = self.gradients(codes[some], tags[some])
            for k, g in gradients.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return loss

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        scores = self._emissions(codes)[0]
        moves, best, came = self.weights["moves"] + self._allowed, scores[:, 0], []
        for t in range(1, codes.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = np.empty(codes.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(codes.shape[1] - 2, -1, -1):
            tags[:, t] = came[t][np.arange(len(codes)), tags[:, t + 1]]
        return tags

    def find(self, texts: list[str], wanted) -> list[list[tuple[int, int, int]]]:
        """The spans (kind, start, end) of each text.

        ``wanted`` tells for an array of character codes which of them every span must contain one
        of. Windows without any cannot add to a span that counts, so they are not tagged.
        """
        coded = [char_codes(t) for t in texts]
        places, windows = [], []
        for k, codes in enumerate(coded):
            at = np.flatnonzero(wanted(codes))
            step = WINDOW - OVERLAP
            numbers = np.unique(np.concatenate([np.maximum(at // step - 1, 0), at // step, at // step + 1]))
            for number in numbers[numbers * step < len(codes)].tolist():
                part = codes[number * step : number * step + WINDOW]
                places.append((k, number * step))
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=32))
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if not windows:
            return found
        tagged = {k: np.zeros(len(coded[k]), np.int64) for k, _ in places}
        for (k, start), tags in zip(places, self.decode(np.array(windows))):
            own = OVERLAP // 2 if start else 0
            # The next window, if there is one, overwrites what lies beyond the middle of the overlap.
            part = tagged[k][start + own : start + WINDOW]
            part[:] = tags[own : own + len(part)]
        for k, tags in tagged.items():
            kind = (tags + 1) // 2
            cuts = np.flatnonzero(np.concatenate(([True], (kind[1:] != kind[:-1]) | (tags[1:] % 2 == 1), [True])))
            found[k] = [(int(kind[a]) - 1, int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:]) if kind[a]]
        return found
