"""A linear softmax over the mean of subword vectors, both learned together, in numpy.

A text is the bag of the character n-grams of its different words, word edges included, so that a
word repeated a thousand times counts once. Each n-gram has a vector
(hashed, so there is a fixed number of them). An unseen spelling shares most n-grams with the spellings
that the model has seen, and so most of its vectors.
"""

from __future__ import annotations

import numpy as np

SHORTEST, LONGEST = 3, 6
BUCKETS = 1 << 18
DIMENSIONS = 8
# N-grams of fewer texts speak for neither class, or the model would learn single texts by heart.
MIN_TEXTS = 5
# Texts shown in all, however few there are, and in one step.
SHOWN, BATCH, RATE = 16_000, 32, 4.0

# ASCII characters but letters separate words. Bytes of other characters are letters.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
# A text is judged as if it had so many more n-grams that speak for neither class; a few stray
# n-grams then don't decide over a short text.
NEUTRAL = 2000


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of the texts, and the number of the text that each is from."""
    words = [dict.fromkeys(t.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()) for t in texts]
    parts = [b" " + b" ".join(w) + b" " * LONGEST for w in words]
    data = np.frombuffer(b"".join(parts), np.uint8)
    owners = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    letter = data != 0x20
    codes = data.astype(np.uint32)
    last = len(data) - LONGEST + 1
    value, inside = codes[:last].copy(), np.ones(max(0, last), bool)
    found, sources = [], []
    for n in range(2, LONGEST + 1):
        value = value * np.uint32(0x01000193) ^ codes[n - 1 : last + n - 1]
        if n > 2:
            # Only the first and the last character may be a word's edge.
            inside &= letter[n - 2 : last + n - 2]
        if n >= SHORTEST:
            at = np.flatnonzero(inside)
            mixed = (value[at] ^ value[at] >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32))
            sources.append(owners[at])
    return np.concatenate(found), np.concatenate(sources)


class SubwordBag:
    """Two classes; ``evidence`` is what each n-gram adds to the log-odds before the mean is taken."""

    def __init__(self, evidence: np.ndarray, bias: float):
        self.evidence, self.bias = evidence, bias

    def log_odds(self, texts: list[str]) -> np.ndarray:
        """Of class 1 against class 0, for each text. A text without n-grams has the bias alone."""
        if not texts:
            return np.zeros(0)
        buckets, sources = subwords(texts)
        sums = np.bincount(sources, self.evidence[buckets], len(texts))
        return sums / (np.bincount(sources, minlength=len(texts)) + NEUTRAL) + self.bias

    @classmethod
    def fit(cls, texts: list[str], classes: np.ndarray, seed: int = 0) -> "SubwordBag":
        """Vectors and softmax weights by stochastic gradient steps, sized for each parameter by its past gradients."""
        bags = [_bag(t) for t in texts]
        common = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS) >= MIN_TEXTS
        bags = [(b[common[b]], shares[common[b]]) for b, shares in bags]
        rng = np.random.default_rng(seed)
        # Vectors begin at zero, so that n-grams which no training text has don't speak for a class.
        vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        weights, bias = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
        past = [np.full_like(p, 1e-8) for p in (vectors, weights, bias)]
        for _ in range(-(-SHOWN // len(bags))):
            order = rng.permutation(len(bags))
            for start in range(0, len(order), BATCH):
                some = order[start : start + BATCH]
                buckets = np.concatenate([bags[i][0] for i in some])
                shares = np.concatenate([bags[i][1] for i in some])
                sources = np.repeat(np.arange(len(some)), [len(bags[i][0]) for i in some])
                seen, places = np.unique(buckets, return_inverse=True)
                mix = np.zeros((len(some), len(seen)), np.float32)
                mix[sources, places] = shares
                means = mix @ vectors[seen]
                logits = means @ weights + bias
                off = np.exp(logits - logits.max(axis=1, keepdims=True))
                off /= off.sum(axis=1, keepdims=True)
                off[np.arange(len(some)), classes[some]] -= 1
                steps = (mix.T @ (off @ weights.T), means.T @ off, off.sum(axis=0))
                for parameter, squares, gradient, at in zip((vectors, weights, bias), past, steps, (seen, ..., ...)):
                    squares[at] += gradient**2
                    parameter[at] -= RATE * gradient / np.sqrt(squares[at])
        toward = weights[:, 1] - weights[:, 0]
        return cls((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and their shares of its n-grams."""
    buckets, counts = np.unique(subwords([text])[0], return_counts=True)
    return buckets, (counts / (counts.sum() + NEUTRAL)).astype(np.float32)
