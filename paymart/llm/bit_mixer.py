"""Bit-level prediction using logistic context mixing (Mahoney, 2005).

An n-gram packs a byte and its preceding bytes into one integer, with the most recent byte in the
least significant position. Each context order has exact counts of zeros and ones, conditioned on
its context bytes and the bits seen so far. A mixer computes a weighted sum of their log odds, with
the weight set selected by a gate, and an adaptive probability map (APM) refines the result. Both
are trained online: they predict a batch, then take a gradient descent step on its coding cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paymart.llm.arrays import sizes_to_offsets, unpack_bytes

CONTEXT_ORDERS = (0, 1, 2, 3, 4, 5)
# Sentinel bytes that never occur in UTF-8. START pads the context before a text; END terminates it.
START, END = 0xFE, 0xFF

_CONFIDENCE_LEVELS = 8
_NUM_GATES = 8 * _CONFIDENCE_LEVELS
_NUM_INPUTS = len(CONTEXT_ORDERS) + 1
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_LEARNING_RATE = 0.05
_PRIOR_COUNT = np.float32(0.1)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of each text, including END, and the text offsets."""
    data, offsets = unpack_bytes(texts)
    data = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngram_size = max(CONTEXT_ORDERS) + 1
    ngrams = np.ndarray(len(data), ">i8", padded, strides=(1,)) & (256**ngram_size - 1)
    start_padding = int.from_bytes(bytes([START] * ngram_size))
    for length in range(1, ngram_size):
        indices = (offsets[:-1] + length - 1)[np.diff(offsets) >= length]
        ngrams[indices] = ngrams[indices] % 256**length + (
            start_padding >> 8 * length << 8 * length
        )
    return ngrams, offsets


def get_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the `order` bytes preceding the last byte of each n-gram."""
    return ngrams >> 8 & 256**order - 1


class OrderCounts:
    """Next-byte frequencies for each context of a single order.

    Keys are sorted by context and byte, so bytes with the same bit prefix are adjacent and each
    bit count is the difference of two prefix sums.
    """

    def __init__(self, order: int, ngrams: np.ndarray, occurrences: np.ndarray):
        self._mask = 256 ** (order + 1) - 1
        sort_idx = np.argsort(ngrams & self._mask, kind="stable")
        self._keys = ngrams[sort_idx] & self._mask
        self._before = sizes_to_offsets(occurrences[sort_idx])

    def bit_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for the context of each bit in each n-gram's last byte."""
        keys, inverse = np.unique(ngrams & self._mask, return_inverse=True)
        counts = np.empty((2, len(keys), 8), np.float32)
        context_start = keys >> 8 << 8
        low = self._total_below(context_start)
        high = self._total_below(context_start + 256)
        for bit_idx, shift in enumerate(range(7, -1, -1)):
            middle = self._total_below((keys >> shift | 1) << shift)
            is_one = keys >> shift & 1
            counts[:, :, bit_idx] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse, axis=1).reshape(2, -1)

    def _total_below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self._keys, keys)]


class _Prediction(NamedTuple):
    """Per-bit forward pass results: the target, mixer inputs and log odds of a 1 at each stage."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


class Mixer:
    """A gated logistic mixer and its APM, stored in one `parameters` vector to allow averaging.

    `counts` has one entry per order and only needs to cover the contexts of the input n-grams.
    """

    def __init__(
        self, counts: Sequence[OrderCounts], parameters: np.ndarray | None = None
    ):
        if parameters is None:
            weights = np.append(
                2.0 ** (np.arange(len(CONTEXT_ORDERS)) - len(CONTEXT_ORDERS)), 0
            )
            parameters = np.append(
                np.repeat(weights, _NUM_GATES), np.zeros(256 * _NUM_KNOTS)
            )
        self.parameters, self.counts = parameters, counts
        self._weights = parameters[: _NUM_INPUTS * _NUM_GATES].reshape(
            _NUM_INPUTS, _NUM_GATES
        )
        self._corrections = parameters[_NUM_INPUTS * _NUM_GATES :]
        self._squared_slopes = np.ones(len(parameters))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of the last byte of each n-gram."""
        pred = self._predict(ngrams, own_count=0)
        nats = np.log1p(np.exp(np.where(pred.bits, -pred.refined, pred.refined)))
        return nats.reshape(-1, 8).sum(axis=1) / np.log(2)

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Take one AdaGrad step on already counted n-grams, using leave-one-out predictions."""
        pred = self._predict(ngrams, own_count=1)
        sample_weights = np.repeat(occurrences, 8)
        mixer_error = sample_weights * (_sigmoid(pred.mixed) - pred.bits)
        apm_error = sample_weights * (_sigmoid(pred.refined) - pred.bits)
        knots = np.append(pred.knots, pred.knots + 1)
        knot_errors = np.append(
            apm_error * (1 - pred.past_knot), apm_error * pred.past_knot
        )
        gradients = np.concatenate(
            [
                *(
                    np.bincount(pred.gates, mixer_error * row, _NUM_GATES)
                    for row in pred.inputs
                ),
                np.bincount(knots, knot_errors, len(self._corrections)),
            ]
        )
        self._squared_slopes += gradients**2
        self.parameters -= _LEARNING_RATE * gradients / np.sqrt(self._squared_slopes)

    def _predict(self, ngrams: np.ndarray, own_count: int) -> _Prediction:
        bits = _unpack_last_byte(ngrams).ravel().astype(np.float32)
        inputs = np.ones((_NUM_INPUTS, len(bits)), np.float32)
        for row, counts in zip(inputs[:-1], self.counts, strict=True):
            zeros, ones = counts.bit_counts(ngrams)
            zeros = zeros - own_count * (1 - bits)
            ones = ones - own_count * bits
            row[:] = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        support = zeros + ones
        confidence = (
            np.ceil(np.log2(support + 1) / 2)
            .astype(np.int64)
            .clip(0, _CONFIDENCE_LEVELS - 1)
        )
        gates = confidence * 8 + np.tile(np.arange(8), len(ngrams))
        logits = sum(
            weights[gates] * row for weights, row in zip(self._weights, inputs)
        )
        logits = logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        knot = np.floor(logits)
        knot_idx = (
            _get_bit_prefixes(ngrams).ravel() * _NUM_KNOTS
            + knot.astype(np.int64)
            + _MAX_LOG_ODDS
        )
        lower = self._corrections[knot_idx]
        upper = self._corrections[knot_idx + 1]
        refined_logits = logits + lower + (upper - lower) * (logits - knot)
        return _Prediction(
            bits, inputs, gates, logits, knot_idx, logits - knot, refined_logits
        )


def _unpack_last_byte(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[:, None] >> np.arange(7, -1, -1) & 1


def _get_bit_prefixes(ngrams: np.ndarray) -> np.ndarray:
    """Return the prefix preceding each bit of the last byte, with a leading sentinel 1 bit."""
    return (ngrams[:, None] & 255 | 256) >> np.arange(8, 0, -1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
