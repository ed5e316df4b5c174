"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The input is a stream of symbols in which 0 marks the end of a document. The model predicts the class of the next
symbol, then the symbol within that class. A lane is one sequence in a batch. Hidden states have shape
``(hidden_size, batch_size)``, so that each gate is a contiguous slice. Biases are applied through an extra row of
ones, so that each layer is a single matrix multiplication.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from plenaria.llm.adam import Adam, Weights
from plenaria.llm.batches import offsets, concat_ranges, split_by_size

END_SYMBOL = 0

_MAX_LANES = 512
_MIN_LANE_TOKENS = 1024
_SCORING_WINDOW_TOKENS = 10_000
_SOFTMAX_CELLS = 1 << 15
# For base-2 logits up to this magnitude, the softmax denominator neither overflows nor underflows in float32.
_MAX_SAFE_LOGIT_BITS = 100.0
_HALF = np.float32(0.5)


class SymbolClasses(NamedTuple):
    """Symbol-to-class mapping. Class ``c`` has a softmax over the symbols in ``[bounds[c], bounds[c + 1])``.

    Classes beyond ``bounds`` have no within-class softmax: only the class is predicted, and its symbols are
    distinguished only as inputs.
    """

    of_symbol: np.ndarray
    bounds: np.ndarray


def init_weights(
    classes: SymbolClasses,
    frequencies: np.ndarray,
    hidden: int,
    embedding: int,
    seed: int,
) -> Weights:
    """Initialize random weights, with biases (last columns) set so that the untrained model predicts ``frequencies``."""
    rng = np.random.default_rng(seed)
    class_totals = np.bincount(classes.of_symbol, frequencies)
    num_words = classes.bounds[-1]
    # Spread the update gate biases so that some units capture short-term context and others long-term context.
    gate_bias = np.concatenate([np.linspace(-2, 4, hidden), np.zeros(2 * hidden)])
    word_bias = np.log((frequencies / class_totals[classes.of_symbol])[:num_words])
    class_bias = np.log(class_totals / class_totals.sum())
    weights = {
        "embedding": rng.normal(0, 0.1, (len(frequencies), embedding)),
        "input": np.column_stack(
            [rng.normal(0, embedding**-0.5, (3 * hidden, embedding)), gate_bias]
        ),
        "recurrent": rng.normal(0, 0.3 * hidden**-0.5, (3 * hidden, hidden)),
        "class": np.column_stack(
            [rng.normal(0, 0.05, (len(class_totals), hidden)), class_bias]
        ),
        "word": np.column_stack([np.zeros((num_words, hidden)), word_bias]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def train(
    weights: Weights,
    optimizer: Adam,
    classes: SymbolClasses,
    symbols: np.ndarray,
    window: int,
    learning_rate: float,
) -> None:
    """Train for one pass over ``symbols``, split into parallel sequences, with truncated backpropagation through time.

    The hidden state carries over between windows; gradients do not.
    """
    batch_size = int(np.clip(len(symbols) // _MIN_LANE_TOKENS, 1, _MAX_LANES))

    def batchify(values: np.ndarray, pad_value: int) -> np.ndarray:
        return (
            np.pad(values, (0, -len(values) % batch_size), constant_values=pad_value)
            .reshape(batch_size, -1)
            .T.copy()
        )

    inputs = batchify(np.roll(symbols, 1), END_SYMBOL)
    targets = batchify(symbols, -1)
    state = np.zeros((weights["recurrent"].shape[1], batch_size), np.float32)
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        _, gradients, state = backpropagate(
            weights, classes, inputs[steps], targets[steps], state
        )
        optimizer.step(gradients, learning_rate, examples=window * batch_size)


def backpropagate(
    weights: Weights,
    classes: SymbolClasses,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
) -> tuple[float, Weights, np.ndarray]:
    """Return the summed loss, gradients and final hidden state for one window of shape ``(seq_len, batch_size)``.

    A target of -1 marks padding.
    """
    (seq_len, batch_size), hidden_size = inputs.shape, len(state)
    embedded = _embed(weights, inputs.reshape(-1))
    outputs = np.empty((hidden_size + 1, seq_len * batch_size), state.dtype)
    outputs[hidden_size], state, cache = 1, state.copy(), []
    for step, step_inputs in enumerate(inputs):
        step_cols = slice(step * batch_size, (step + 1) * batch_size)
        doc_starts = np.flatnonzero(step_inputs == END_SYMBOL)
        prev_state = state
        prev_state[:, doc_starts] = 0
        state, *activations = _gru_step(
            weights["recurrent"], weights["input"] @ embedded[:, step_cols], prev_state
        )
        outputs[:hidden_size, step_cols] = state
        cache.append((step_cols, doc_starts, prev_state, *activations))

    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    log_probs, d_outputs = _predict(
        weights, classes, outputs, targets.reshape(-1), gradients
    )
    d_state = np.zeros_like(state)
    d_embedded = np.empty_like(embedded)
    d_gates = np.empty((3 * hidden_size, batch_size), state.dtype)
    d_update, d_reset, d_candidate = d_gates.reshape(3, hidden_size, batch_size)
    for (
        step_cols,
        doc_starts,
        prev_state,
        gated_delta,
        candidate,
        (update, reset, recurrent_term),
    ) in reversed(cache):
        d_state += d_outputs[:, step_cols]
        d_prev_state = d_state * update
        d_state -= d_prev_state
        np.multiply(d_state, gated_delta, out=d_update)
        np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
        d_recurrent_proj = d_candidate * reset
        np.multiply(d_candidate - d_recurrent_proj, recurrent_term, out=d_reset)
        gradients["input"] += d_gates @ embedded[:, step_cols].T
        np.matmul(weights["input"].T, d_gates, out=d_embedded[:, step_cols])
        d_candidate[:] = d_recurrent_proj
        gradients["recurrent"] += d_gates @ prev_state.T
        d_state = np.add(
            weights["recurrent"].T @ d_gates, d_prev_state, out=d_prev_state
        )
        d_state[:, doc_starts] = 0
    step_inputs = inputs.reshape(-1).astype(np.intp)
    for dim, values in enumerate(d_embedded[:-1]):
        gradients["embedding"][:, dim] = np.bincount(
            step_inputs, values, len(weights["embedding"])
        )
    return -float(log_probs.sum()), gradients, state


def log_probabilities(
    weights: Weights, classes: SymbolClasses, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each symbol, given the preceding symbols in its document.

    ``lengths`` holds the length of each document. Documents are batched as packed sequences, longest first, so the
    batch shrinks as they end. The hidden state carries over across all windows.
    """
    doc_starts = offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    recurrent_weights = weights["recurrent"]
    log_probs = np.empty(len(symbols))
    state = np.zeros(
        (recurrent_weights.shape[1], len(lengths)), recurrent_weights.dtype
    )
    for start_step, stop_step in split_by_size(active_counts, _SCORING_WINDOW_TOKENS):
        batch_sizes = active_counts[start_step:stop_step]
        positions = doc_starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(start_step, stop_step), batch_sizes)
        embedded = _embed(weights, symbols[positions - 1])
        outputs = np.empty((len(state) + 1, len(positions)), state.dtype)
        outputs[-1] = 1
        for start, stop in pairwise(offsets(batch_sizes).tolist()):
            state = _gru_step(
                recurrent_weights,
                weights["input"] @ embedded[:, start:stop],
                state[:, : stop - start],
            )[0]
            outputs[:-1, start:stop] = state
        log_probs[positions] = _predict(weights, classes, outputs, symbols[positions])[
            0
        ]
    return log_probs


def _embed(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    embedded = np.ones(
        (weights["input"].shape[1], len(symbols)), weights["input"].dtype
    )
    embedded[:-1] = weights["embedding"].take(symbols, axis=0).T
    return embedded


def _gru_step(
    recurrent_weights: np.ndarray, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one GRU time step.

    Return the next state, its difference from the candidate state, the candidate state, and a stack of the update
    gate, the reset gate and the reset-gated recurrent term.
    """
    hidden_size = len(state)
    gates = recurrent_weights @ state
    update_reset = gates[:-hidden_size]
    recurrent_term = gates[-hidden_size:]
    candidate = input_proj[-hidden_size:]
    update_reset += input_proj[:-hidden_size]
    # In-place sigmoid, computed via tanh to avoid overflow.
    update_reset *= _HALF
    np.tanh(update_reset, out=update_reset)
    update_reset *= _HALF
    update_reset += _HALF
    recurrent_term *= update_reset[hidden_size:]
    candidate += recurrent_term
    gated_delta = state - np.tanh(candidate, out=candidate)
    gated_delta *= update_reset[:hidden_size]
    return (
        candidate + gated_delta,
        gated_delta,
        candidate,
        gates.reshape(3, hidden_size, -1),
    )


def _predict(
    weights: Weights,
    classes: SymbolClasses,
    outputs: np.ndarray,
    targets: np.ndarray,
    gradients: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each target.

    If ``gradients`` is given, accumulate into it and also return the gradients of the hidden states.
    """
    if not (valid_mask := targets >= 0).all():
        log_probs = np.zeros(len(targets))
        d_outputs = np.zeros_like(outputs[:-1])
        log_probs[valid_mask], d_outputs[:, valid_mask] = _predict(
            weights, classes, outputs[:, valid_mask], targets[valid_mask], gradients
        )
        return log_probs, d_outputs

    target_classes = classes.of_symbol[targets]
    num_word_classes = len(classes.bounds) - 1
    class_groups = [(slice(0, len(weights["class"])), 0, len(targets))]
    log_probs, d_outputs = _softmax(
        weights["class"],
        outputs,
        target_classes,
        class_groups,
        gradients and gradients["class"],
    )

    class_offsets = offsets(
        np.bincount(target_classes, minlength=num_word_classes)[:num_word_classes]
    ).tolist()
    order = np.argsort(target_classes, kind="stable")[: class_offsets[-1]]
    word_groups = [
        (slice(*word_range), *col_range)
        for word_range, col_range in zip(
            pairwise(classes.bounds.tolist()), pairwise(class_offsets)
        )
    ]
    hidden = outputs.take(order, axis=1)
    word_log_probs, d_hidden = _softmax(
        weights["word"],
        hidden,
        targets[order],
        word_groups,
        gradients and gradients["word"],
    )
    log_probs[order] += word_log_probs
    if gradients:
        for d_output_row, d_hidden_row in zip(d_outputs, d_hidden):
            np.add.at(d_output_row, order, d_hidden_row)
    return log_probs, d_outputs


def _softmax(
    layer: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    groups: list[tuple],
    d_layer: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each target under a grouped softmax.

    Each group ``(rows, start, stop)`` applies a softmax over ``layer[rows]`` to ``hidden[:, start:stop]``.

    Hidden states lie in [-1, 1], so the weights bound the logits and subtracting the maximum is usually unnecessary.
    Logits are computed in base 2 because ``exp2`` is the cheapest exponential.
    """
    layer_base2, targets, col_indices = (
        layer / math.log(2),
        targets.astype(np.intp),
        np.arange(len(targets)),
    )
    may_overflow = (
        np.abs(layer_base2) @ np.ones_like(layer[0])
    ).max() > _MAX_SAFE_LOGIT_BITS
    target_logits, exp_sums = np.empty((2, len(targets)), hidden.dtype)
    d_hidden = (
        None
        if d_layer is None
        else np.empty((len(hidden) - 1, len(targets)), hidden.dtype)
    )
    ones = np.ones(len(layer), layer.dtype)
    for rows, start, stop in groups:
        chunk_size = _SOFTMAX_CELLS // (rows.stop - rows.start) // 64 * 64 + 64
        for chunk_start in range(start, stop, chunk_size):
            cols = slice(chunk_start, min(chunk_start + chunk_size, stop))
            logits = layer_base2[rows] @ hidden[:, cols]
            if may_overflow:
                logits -= logits.max(axis=0)
            target_indices = (targets[cols] - rows.start) * logits.shape[
                1
            ] + col_indices[: logits.shape[1]]
            target_logits[cols] = logits.take(target_indices)
            exp_sums[cols] = ones[rows] @ np.exp2(logits, out=logits)
            if d_layer is not None:
                logits *= np.reciprocal(exp_sums[cols])
                logits.reshape(-1)[target_indices] -= 1
                d_layer[rows] += logits @ hidden[:, cols].T
                np.matmul(layer[rows, :-1].T, logits, out=d_hidden[:, cols])
    return target_logits * math.log(2) - np.log(exp_sums), d_hidden
