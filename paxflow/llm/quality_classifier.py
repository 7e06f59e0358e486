"""Supervised subword embeddings that tell good texts from bad ones.

A text's features are its words, its pairs of neighbouring words and the 3- and 4-byte
pieces inside its words, all hashed into one table of learned vectors. A document is the
average of its features' vectors; a softmax layer over two classes turns it into a
probability. Both layers are trained together by stochastic gradient descent.

A pair of equal words has one feature of its own, whatever the word, so that stuttering
texts look alike.

Defined results for odd input: a null or empty text has no features and gets the
probability of an average document without evidence (the output layer's bias).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paxflow.llm.hashing import SpanHashes, mixed, runs

_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True


@dataclass(frozen=True)
class EmbeddingSettings:
    max_examples: int = 6000
    bits: int = 18
    dimensions: int = 8
    epochs: int = 5
    rate: float = 0.5
    seed: int = 1


def features(text: bytes, bits: int) -> np.ndarray:
    """Table indexes of the features of a text, repeats included."""
    data = np.frombuffer(text, np.uint8)
    inside = ~_WHITE[data]
    starts, ends = runs(inside)
    if not len(starts):
        return np.empty(0, np.int64)
    hashes = SpanHashes(data)
    words = hashes.of(starts, ends)
    pairs = words[:-1] * np.uint64(3) + words[1:] * np.uint64(5)
    pairs[words[:-1] == words[1:]] = 11
    found = [words, pairs]
    for size in (3, 4):
        piece = hashes.windows(size)
        # White space may only stand at either end, where it marks a word's edge.
        within = np.ones(len(piece), bool)
        for k in range(1, size - 1):
            within &= inside[k : k + len(piece)]
        found.append(piece[within] + np.uint64(size))
    return mixed(np.concatenate(found), bits)


def fit(texts: list[bytes], labels: np.ndarray, settings: EmbeddingSettings = EmbeddingSettings()) -> dict[str, np.ndarray]:
    """Train on texts with labels 0 and 1.

    The model is returned folded: since the output layer is linear, each feature's vector
    matters only through its difference between the two classes' outputs, one number.
    """
    rng = np.random.default_rng(settings.seed)
    size = 1 << settings.bits
    vectors = rng.uniform(-1, 1, (size, settings.dimensions)) / settings.dimensions
    output, bias = np.zeros((2, settings.dimensions)), np.zeros(2)
    examples = []
    for text in texts:
        index, count = np.unique(features(text, settings.bits), return_counts=True)
        examples.append((index.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
    steps, total = 0, max(1, settings.epochs * len(examples))
    for _ in range(settings.epochs):
        for k in rng.permutation(len(examples)):
            index, share = examples[k]
            rate = settings.rate * (1 - steps / total)
            steps += 1
            mean = share @ vectors[index]
            scores = output @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[int(labels[k] > 0)] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            vectors[index] -= (rate * len(index) ** 0.5) * share[:, None] * back
    return {
        "weight": (vectors @ (output[1] - output[0])).astype(np.float32),
        "bias": np.array([bias[1] - bias[0]], np.float64),
    }


def score(model: dict[str, np.ndarray], text: bytes) -> float:
    """Probability of label 1."""
    weight = model["weight"]
    index = features(text, len(weight).bit_length() - 1)
    evidence = float(weight[index].mean(dtype=np.float64)) if len(index) else 0.0
    return float(1 / (1 + np.exp(-np.clip(evidence + model["bias"][0], -500, 500))))
