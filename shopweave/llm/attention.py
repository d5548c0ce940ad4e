"""Gated attention over bags of instances (Ilse, Tomczak and Welling, 2018).

Instances are the rows of one matrix. ``counts`` says how many consecutive rows each bag has, one at
least. Only bags have labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopweave.llm.words import bounds_of, ranges

ENCODING_SIZE = 24
ATTENTION_SIZE = 12

_STEPS = 500
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3

# Each layer is a matrix whose last row is its bias.
Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    """What the network computes on the way from instances to the scores of their bags."""

    encodings: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def attend(weights: Weights, instances: np.ndarray, counts: np.ndarray) -> Activations:
    """Encode the instances, weigh them within each bag, and score the weighted encodings."""
    firsts = bounds_of(counts)[:-1]
    encodings = np.tanh(_layer(instances, weights["encoder"]))
    relevance = np.tanh(_layer(encodings, weights["relevance"]))
    gates = _sigmoid(_layer(encodings, weights["gate"]))
    energy = _layer(relevance * gates, weights["attention"])[:, 0]
    odds = np.exp(energy - np.repeat(np.maximum.reduceat(energy, firsts), counts))
    attention = odds / np.repeat(np.add.reduceat(odds, firsts), counts)
    pooled = np.add.reduceat(attention[:, None] * encodings, firsts)
    scores = _sigmoid(_layer(pooled, weights["output"]))[:, 0]
    return Activations(encodings, relevance, gates, attention, pooled, scores)


def gradients(
    weights: Weights, instances: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """The gradient of the bags' mean cross-entropy."""
    encodings, relevance, gates, attention, pooled, scores = attend(
        weights, instances, counts
    )
    at_output = (scores - labels)[:, None] / len(labels)
    at_pooled = np.repeat(at_output @ weights["output"][:-1].T, counts, axis=0)
    at_encodings = attention[:, None] * at_pooled
    spread = encodings - np.repeat(pooled, counts, axis=0)
    at_energy = (at_encodings * spread).sum(axis=1, keepdims=True)
    at_gated = at_energy @ weights["attention"][:-1].T
    at_relevance = at_gated * gates * (1 - relevance**2)
    at_gates = at_gated * relevance * gates * (1 - gates)
    at_encodings += (
        at_relevance @ weights["relevance"][:-1].T + at_gates @ weights["gate"][:-1].T
    )
    layers = {
        "encoder": (instances, at_encodings * (1 - encodings**2)),
        "relevance": (encodings, at_relevance),
        "gate": (encodings, at_gates),
        "attention": (relevance * gates, at_energy),
        "output": (pooled, at_output),
    }
    return {
        name: np.vstack([inputs.T @ errors, errors.sum(axis=0)])
        for name, (inputs, errors) in layers.items()
    }


def fit(
    instances: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train all layers together with Adam. Without bags, the network scores everything 0.5."""
    random = np.random.default_rng(seed)
    shapes = {
        "encoder": (instances.shape[1], ENCODING_SIZE),
        "relevance": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "attention": (ATTENTION_SIZE, 1),
    }
    weights = {
        name: random.normal(0, inputs**-0.5, (inputs + 1, outputs))
        for name, (inputs, outputs) in shapes.items()
    } | {"output": np.zeros((ENCODING_SIZE + 1, 1))}
    if not len(labels):
        return weights

    firsts = bounds_of(counts)
    centre = instances.mean(axis=0, dtype=np.float64)
    means = dict.fromkeys(weights, 0.0)
    squares = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1):
        bags = random.choice(
            len(labels), min(len(labels), _BAGS_PER_STEP), replace=False
        )
        centred = instances[ranges(firsts[bags], counts[bags])] - centre
        rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients(
            weights, centred, counts[bags], labels[bags]
        ).items():
            gradient[:-1] += _WEIGHT_DECAY * weights[name][:-1]
            means[name] = 0.9 * means[name] + 0.1 * gradient
            squares[name] = 0.999 * squares[name] + 0.001 * gradient**2
            weights[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-8)
    weights["encoder"][-1] -= centre @ weights["encoder"][:-1]
    return weights


def _layer(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
