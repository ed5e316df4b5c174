"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag has one label and any number of instances. Each instance is encoded, a gated network computes attention weights
within each bag, and a logistic output layer scores the weighted mean of the encodings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plenaria.llm.adam import Adam, Weights, sigmoid
from plenaria.llm.batches import offsets, concat_ranges

_ENCODING_DIM = 24
_ATTENTION_DIM = 12
_TRAINING_STEPS = 800
_BATCH_SIZE = 96
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 2e-5


class Bags(NamedTuple):
    """Instance feature rows concatenated in bag order, and the number of instances in each bag (at least one)."""

    features: np.ndarray
    sizes: np.ndarray


class PoolingOutput(NamedTuple):
    """Outputs of a forward pass. ``pooled`` and ``probability`` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights so that every bag has a predicted probability of 0.5."""
    weights = {
        "encoder": rng.normal(0, 0.1, (num_features, _ENCODING_DIM)),
        "encoder_bias": np.zeros(_ENCODING_DIM),
        "content": rng.normal(0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)),
        "gate": rng.normal(0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)),
        "attention": rng.normal(0, _ATTENTION_DIM**-0.5, _ATTENTION_DIM),
        "output": np.zeros(_ENCODING_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def forward(weights: Weights, bags: Bags) -> PoolingOutput:
    """Run a forward pass: encode the instances, apply attention pooling and score each bag."""
    starts = offsets(bags.sizes)[:-1]
    encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attn_scores = (content * gate) @ weights["attention"]
    attention = np.exp(
        attn_scores - np.repeat(np.maximum.reduceat(attn_scores, starts), bags.sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, starts), bags.sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    probability = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return PoolingOutput(encoded, content, gate, attention, pooled, probability)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
    encoded, content, gate, attention, pooled, probability = forward(weights, bags)
    d_logit = (probability - labels) / len(labels)
    d_instance_logit = np.repeat(d_logit, bags.sizes) * attention
    d_attn_scores = d_instance_logit * (
        encoded @ weights["output"] - np.repeat(pooled @ weights["output"], bags.sizes)
    )
    d_gated = np.outer(d_attn_scores, weights["attention"]) * gate
    d_content = d_gated * (1 - content**2)
    d_gate = d_gated * content * (1 - gate)
    d_encoded = (
        np.outer(d_instance_logit, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": bags.features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_scores @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def fit(bags: Bags, labels: np.ndarray, seed: int) -> Weights:
    """Train on binary (0 or 1) bag labels using randomly sampled mini-batches."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.features.shape[1], rng)
    optimizer = Adam(weights)
    starts = offsets(bags.sizes)[:-1]
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = Bags(
            bags.features[concat_ranges(starts[batch_idx], bags.sizes[batch_idx])],
            bags.sizes[batch_idx],
        )
        gradients = compute_gradients(weights, batch, labels[batch_idx])
        regularized_gradients = {
            name: value + _WEIGHT_DECAY * weights[name]
            for name, value in gradients.items()
        }
        optimizer.step(
            regularized_gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        )
    return weights
