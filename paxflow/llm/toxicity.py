"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

Features are the distinct words of a text, the beginnings of its longer words (so that
inflected and compound forms share evidence), its pairs of neighbours, and its skip-grams
(two words with one or two others between them). Every coordinate has its own learning
rate, and the L1 term keeps weights at exactly zero until a feature has earned one, so
the model is a short list of weights that is cheap to broadcast.

Words are runs of letters, digits and non-ASCII characters in lower case; punctuation
glued to a word does not hide it.

Defined results for odd input: a null, empty or wordless text has only the constant
feature, so it gets the score of a text without evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paxflow.llm.hashing import SpanHashes, mixed, runs

_LETTER = np.zeros(256, bool)
_LETTER[128:] = True
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

#: Lengths, in bytes, of the word beginnings that count as features of longer words.
STEM_BYTES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class FtrlSettings:
    max_examples: int = 12000
    bits: int = 22
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 4
    seed: int = 1


def features(text: bytes, bits: int) -> np.ndarray:
    """Table indexes of a text's features, repeats included; index 0 is the constant."""
    data = np.frombuffer(text.lower(), np.uint8)
    starts, ends = runs(_LETTER[data])
    if not len(starts):
        return np.zeros(1, np.int64)
    hashes = SpanHashes(data)
    words = hashes.of(starts, ends)
    found = [words]
    for size in STEM_BYTES:
        longer = starts[ends - starts > size]
        found.append(hashes.of(longer, longer + size) + np.uint64(size))
    for gap in (1, 2, 3):
        found.append(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(5) + np.uint64(gap))
    return np.append(mixed(np.concatenate(found), bits), 0)


def fit(texts: list[bytes], labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> dict[str, np.ndarray]:
    """Train on texts with labels 0 and 1; return the non-zero weights by table index."""
    size = 1 << settings.bits
    slope, spread = np.zeros(size), np.zeros(size)
    examples = [np.unique(features(text, settings.bits)).astype(np.int32) for text in texts]

    def weights(index: np.ndarray | slice) -> np.ndarray:
        z, n = slope[index], spread[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for k in rng.permutation(len(examples)):
            index = examples[k]
            weight = weights(index)
            gradient = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - labels[k]
            grown = spread[index] + gradient**2
            slope[index] += gradient - (np.sqrt(grown) - np.sqrt(spread[index])) / settings.alpha * weight
            spread[index] = grown
    weight = weights(slice(None))
    kept = np.flatnonzero(weight)
    return {"index": kept, "weight": weight[kept], "bits": np.array([settings.bits])}


def score(model: dict[str, np.ndarray], text: bytes) -> float:
    """Probability that a text is toxic."""
    if "table" not in model:  # spread out once in each worker
        model["table"] = np.zeros(1 << int(model["bits"][0]), np.float32)
        model["table"][model["index"]] = model["weight"]
    index = features(text, int(model["bits"][0]))
    index = np.unique(index[model["table"][index] != 0])
    return float(1 / (1 + np.exp(-np.clip(model["table"][index].sum(dtype=np.float64), -500, 500))))
