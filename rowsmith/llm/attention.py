"""A small causal self-attention language model, with per-task training and scoring.

A token's hidden state is the sum of its token embedding, its positional embedding and the output
of causally masked attention. The output layer is a class-factored softmax (Goodman 2001): the
hidden state predicts the next token's frequency class, and corpus counts give the distribution
within each class. This keeps the cost per token independent of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from math import gcd, log
from typing import NamedTuple

import numpy as np

from rowsmith.llm.arrays import RaggedArray, lengths_to_offsets, ranges

WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.2
# Logits are base 2. They are clipped to this magnitude to avoid overflow and underflow in exp2.
MAX_LOGIT = 40.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Windows advance by `stride`; the rest of each window is left context.

    The defaults are small enough to train on every token of a corpus using only CPUs.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 128

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError(
                "the width must be even, and the stride from 1 to the window's length"
            )

    @cached_property
    def causal_mask(self) -> np.ndarray:
        """The mask for a window's last `stride` positions: 1 where attention is allowed, else 0."""
        return np.tri(self.stride, self.window, self.window - self.stride, np.float32)


class WindowBatch(NamedTuple):
    """Input ids, next-token targets for the last `stride` inputs, and a non-padding target mask."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray

    def pick(self, rows: slice | np.ndarray) -> WindowBatch:
        ids = (array[rows].astype(np.intp) for array in (self.inputs, self.targets))
        return WindowBatch(*ids, self.real[rows])


@dataclass(frozen=True)
class AttentionModel:
    """A model with all its parameters in one `table`, so Spark can average them row by row."""

    shape: ModelConfig
    start_id: int
    token_log_shares: np.ndarray
    token_classes: np.ndarray
    class_shares: np.ndarray
    table: np.ndarray

    @classmethod
    def untrained(
        cls, config: ModelConfig, counts: np.ndarray, start_id: int
    ) -> AttentionModel:
        """Initialise a model that predicts the smoothed unigram distribution of `counts`."""
        priors = (counts + 0.5) / (counts + 0.5).sum()
        classes = _assign_frequency_classes(priors, config.classes)
        class_priors = np.bincount(classes, priors).astype(np.float32)
        random_rows = len(counts) + config.window + 2 * config.width
        table = np.zeros((random_rows + len(class_priors), config.width), np.float32)
        table[:random_rows] = np.random.default_rng(0).normal(
            0, 0.2, (random_rows, config.width)
        )
        # Sinusoidal initial positions let one query projection attend to a fixed relative offset.
        frequencies = np.geomspace(
            np.pi / config.window, 0.8 * np.pi, config.width // 2
        )
        angles = np.arange(config.window)[:, None] * frequencies
        table[len(counts) :][: config.window] = (
            np.hstack([np.sin(angles), np.cos(angles)]) / 2
        )
        return cls(config, start_id, np.log(priors), classes, class_priors, table)

    @cached_property
    def parts(self) -> list[np.ndarray]:
        """Views of `table`: the token, position, query, value and output class weights."""
        sizes = [
            len(self.token_classes),
            self.shape.window,
            self.shape.width,
            self.shape.width,
        ]
        return np.split(self.table, np.cumsum(sizes))

    def windows(self, texts: RaggedArray) -> tuple[WindowBatch, np.ndarray]:
        """Return sliding windows in which each token is a target once, and their text indices.

        Each text is left-padded with `start_id`, so no window spans two texts.
        """
        window = self.shape.window
        stride = self.shape.stride
        counts = -(-texts.lengths // stride)
        left_pad = window - stride + 1
        starts = lengths_to_offsets(counts * stride + left_pad)
        pad_lengths = left_pad + np.append(0, counts * stride - texts.lengths)
        padded = np.insert(
            texts.values, np.repeat(texts.bounds, pad_lengths), self.start_id
        )
        text_idx = np.repeat(np.arange(len(texts)), counts)
        pos = ranges(np.zeros_like(counts), counts) * stride
        spans = np.lib.stride_tricks.sliding_window_view(padded, window + 1)[
            starts[text_idx] + pos
        ]
        target_mask = np.arange(stride) < (texts.lengths[text_idx] - pos)[:, None]
        return WindowBatch(spans[:, :-1], spans[:, -stride:], target_mask), text_idx

    def log_chances(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log-probability of each text."""
        windows, text_idx = self.windows(texts)
        log_probs = np.zeros(len(text_idx))
        for start in range(0, len(text_idx), WINDOWS_PER_STEP):
            rows = slice(start, start + WINDOWS_PER_STEP)
            log_probs[rows] = (
                ForwardPass(self, windows.pick(rows)).log_chances().sum(axis=1)
            )
        return np.bincount(text_idx, log_probs, len(texts))

    def trained_on(self, batches: Iterable[RaggedArray]) -> tuple[AttentionModel, int]:
        """Train a copy for one epoch of row-wise AdaGrad and return it with the token count."""
        model = replace(self, table=self.table.copy())
        num_tokens = 0
        grad_sq_sums = np.ones(len(self.table), np.float32)
        rng = np.random.default_rng(0)
        for texts in batches:
            windows, text_idx = self.windows(texts)
            order = rng.permutation(len(text_idx))
            num_tokens = num_tokens + len(texts.values)
            for start in range(0, len(order), WINDOWS_PER_STEP):
                minibatch = windows.pick(order[start : start + WINDOWS_PER_STEP])
                rows, grads = ForwardPass(model, minibatch).gradient()
                grad_sq_sums[rows] += (
                    np.einsum("ij,ij->i", grads, grads) / self.shape.width
                )
                model.table[rows] -= (
                    grads * (LEARNING_RATE / np.sqrt(grad_sq_sums[rows]))[:, None]
                )
        return model, num_tokens


class ForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation.

    With a single head, the key projection is absorbed into the query projection, and the value
    projection can be applied after the weighted sum instead of before it.
    """

    def __init__(self, model: AttentionModel, windows: WindowBatch) -> None:
        self.model, self.windows = model, windows
        token_emb, position_emb, w_query, w_value, w_class = model.parts
        self.embedded = token_emb.take(windows.inputs, axis=0) + position_emb
        self.keys = _contiguous_transpose(self.embedded)
        self.asking = self.embedded[:, -model.shape.stride :]
        self.queries = self.asking @ w_query
        self.attention = _exp2_in_place(self.queries @ self.keys)
        self.attention *= model.shape.causal_mask
        self.attention *= 1 / _row_sums(self.attention)
        self.gathered = self.attention @ self.embedded
        self.states = _group_windows(self.asking + self.gathered @ w_value)
        self.boosts, self.totals = _class_softmax_terms(
            self.states, w_class, model.class_shares
        )
        self.target_classes = model.token_classes[windows.targets].reshape(
            self.totals.shape
        )
        row_starts = np.arange(0, self.boosts.size, len(w_class)).reshape(
            self.totals.shape
        )
        self.target_cells = row_starts + self.target_classes

    def log_chances(self) -> np.ndarray:
        """Return the natural log-probability of each target, or zero for padding."""
        ratios = np.maximum(
            self.boosts.take(self.target_cells) / self.totals, 4.0**-MAX_LOGIT
        )
        log_priors = self.model.token_log_shares[self.windows.targets]
        return (
            log_priors + np.log(ratios).reshape(log_priors.shape)
        ) * self.windows.real

    def gradient(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gradients of the table rows that affect the loss (in bits).

        Modifies cached activations in place, so the forward pass cannot be reused.
        """
        token_emb, _, w_query, w_value, w_class = self.model.parts
        priors = self.model.class_shares
        errors = self.boosts
        weights = _group_windows(self.windows.real[..., None]) / self.totals[..., None]
        errors.ravel()[self.target_cells] -= self.totals / priors[self.target_classes]
        d_states = (errors @ (priors[:, None] * w_class) * weights).reshape(
            self.asking.shape
        )
        d_context = d_states @ _contiguous_transpose(w_value)
        d_context_scaled = d_context * log(2)
        d_logits = d_context_scaled @ self.keys
        d_logits -= _row_sums(d_context_scaled * self.gathered)
        d_logits *= self.attention
        d_queries = d_logits @ self.embedded
        d_embedded = self.attention.mT @ d_context + d_logits.mT @ self.queries
        d_embedded[
            :, -self.model.shape.stride :
        ] += d_states + d_queries @ _contiguous_transpose(w_query)
        ids, d_token_emb = _sum_by_id(
            self.windows.inputs.ravel(), d_embedded, len(token_emb)
        )
        grads = [
            d_token_emb,
            d_embedded.sum(axis=0),
            (self.asking.mT @ d_queries).sum(axis=0),
            (self.gathered.mT @ d_states).sum(axis=0),
            (errors.mT @ (self.states * weights)).sum(axis=0) * priors[:, None],
        ]
        return np.append(
            ids, np.arange(len(token_emb), len(self.model.table))
        ), np.vstack(grads)


def _class_softmax_terms(
    states: np.ndarray, w_class: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's exponentiated class logits and their prior-weighted total.

    Extreme logits are rare, so detecting them in the totals is cheaper than scanning the logits.
    """
    logits = states @ _contiguous_transpose(w_class)
    with np.errstate(all="ignore"):
        exp_logits = np.exp2(logits, out=logits)
        totals = exp_logits @ priors
        if np.abs(np.log2(totals)).max() <= MAX_LOGIT:
            return exp_logits, totals
    exp_logits = _exp2_in_place(states @ w_class.T)
    return exp_logits, exp_logits @ priors


def _group_windows(windows: np.ndarray) -> np.ndarray:
    """Stack windows in groups of up to 16, the fastest size for the output layer's matmuls."""
    return windows.reshape(len(windows) // gcd(len(windows), 16), -1, windows.shape[-1])


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, which is much faster than a view in small matmuls."""
    return matrices.mT.copy()


def _row_sums(matrices: np.ndarray) -> np.ndarray:
    return matrices @ np.ones((matrices.shape[-1], 1), matrices.dtype)


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > MAX_LOGIT:
        logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    return np.exp2(logits, out=logits)


def _sum_by_id(
    ids: np.ndarray, rows: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids and the sum of the rows for each id."""
    id_to_index = np.empty(vocab_size, np.intp)
    indices = np.arange(len(ids))
    id_to_index[ids] = indices
    unique_ids = ids[id_to_index[ids] == indices]
    id_to_index[unique_ids] = indices[: len(unique_ids)]
    sums = np.zeros((len(unique_ids), rows.shape[-1]), rows.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(id_to_index[ids], axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), rows.ravel())
    return unique_ids, sums


def _assign_frequency_classes(priors: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin ids by descending frequency into up to `num_classes` classes of similar total mass."""
    order = np.argsort(-priors, kind="stable")
    cdf = np.append(0, np.cumsum(priors[order]))
    classes, start = np.empty(len(priors), np.intp), 0
    for class_id in range(num_classes):
        classes[order[start:]] = class_id
        end = np.searchsorted(
            cdf, cdf[start] + (1 - cdf[start]) / (num_classes - class_id)
        )
        start = min(end, len(priors))
    return classes
