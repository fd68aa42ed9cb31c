"""Context-mixing model that predicts each bit of a byte by logistic mixing, followed by an adaptive calibration map.

An event is a byte and its preceding bytes, packed into an integer with the oldest byte least significant. Bits are
predicted most significant first. A node is the bits of the byte seen so far, prefixed with a leading one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from celltrail.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    is_run_start,
    concat_ranges,
)
from celltrail.llm.kernels.texts import Texts, Words

END_MARKER = b"\n"
PSEUDO_COUNT = np.float32(0.2)
CONFIDENCE_LEVELS = 10
KNOTS = 25  # interpolation knots of the calibration map, one logit apart
PRIOR_PRECISION = 20.0
MAX_STEP = 0.25
EVENTS_PER_MINIBATCH = 256
MAX_SHORT_ORDER = 2  # at most 256 ** 3 (context, next byte) pairs, so they all fit in each task's memory


@dataclass(frozen=True)
class Contexts:
    """The context orders of the model. There is one predictor per order, i.e. per number of preceding bytes."""

    orders: tuple[int, ...] = (0, 1, 2, 3, 4, 5)

    def __post_init__(self) -> None:
        if (
            list(self.orders) != sorted(set(self.orders))
            or not 0 <= self.orders[0] <= self.orders[-1] <= 6
        ):
            raise ValueError("orders must rise, from 0 to 6 at most")

    @property
    def history(self) -> int:
        return self.orders[-1]

    @property
    def short(self) -> tuple[int, ...]:
        return tuple(order for order in self.orders if order <= MAX_SHORT_ORDER)

    @property
    def long(self) -> tuple[int, ...]:
        return self.orders[len(self.short) :]

    def events(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the events and per-text offsets, reading each text as single-spaced words plus an end marker."""
        joined = pc.binary_join(to_list_array(words.values, words.bounds), b" ")
        stream = Texts.of(
            pc.binary_join_element_wise(
                END_MARKER * self.history, joined, END_MARKER, b""
            )
        )
        packed = np.ndarray(
            len(stream.data), "<i8", np.pad(stream.data, (0, 8)), strides=(1,)
        )
        is_valid_start = np.ones(len(packed), bool)
        is_valid_start[
            concat_ranges(
                stream.bounds[1:] - self.history, np.full(len(stream), self.history)
            )
        ] = False
        events = packed[is_valid_start]
        events &= (256 << 8 * self.history) - 1
        return events, stream.bounds - self.history * np.arange(len(stream.bounds))


@dataclass(frozen=True)
class Counters:
    """Next-byte counts for each context of one order. Keys are stored unhashed, so contexts never collide."""

    order: int
    history: int
    keys: (
        np.ndarray
    )  # sorted; the context is in the high bytes and the next byte in the lowest
    before: np.ndarray  # exclusive prefix sums of the counts, followed by the total

    @staticmethod
    def _keys(order: int, history: int, events: np.ndarray) -> np.ndarray:
        context = (events >> 8 * (history - order)) & ((1 << 8 * order) - 1)
        return context << 8 | events >> 8 * history

    @classmethod
    def of(
        cls, order: int, history: int, events: np.ndarray, counts: np.ndarray
    ) -> "Counters":
        keys = cls._keys(order, history, events)
        sort_idx = np.argsort(keys)
        is_start = is_run_start(keys[sort_idx])
        return cls(
            order,
            history,
            keys[sort_idx[is_start]],
            sizes_to_offsets(counts[sort_idx])[np.append(is_start, True)],
        )

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return how many zeros and ones followed the context and node, for each of the eight bits of each event.

        The bytes under a node form a contiguous key range, which each bit bisects.
        """
        keys, inverse = np.unique(
            self._keys(self.order, self.history, events), return_inverse=True
        )
        low, high = (
            self.before[np.searchsorted(self.keys, (keys & ~255) + offset)]
            for offset in (0, 256)
        )
        counts = np.empty((2, len(keys), 8), np.float32)
        for depth, shift in enumerate(range(7, -1, -1)):
            middle = self.before[
                np.searchsorted(self.keys, (keys >> shift | 1) << shift)
            ]
            counts[0, :, depth], counts[1, :, depth] = middle - low, high - middle
            is_one = keys >> shift & 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse, axis=1).reshape(2, -1)


class OnlineNewton:
    """Online optimiser in which each weight set takes one Newton step per mini-batch, using its accumulated Hessian."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.precision = np.tile(
            PRIOR_PRECISION * np.eye(weights.shape[1]), (len(weights), 1, 1)
        )

    def weigh(self, set_ids: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        set_ids = set_ids.astype(np.intp)
        return sum(
            weights.take(set_ids) * row
            for weights, row in zip(self.weights.T.astype(np.float32), inputs)
        )

    def learn(
        self,
        set_ids: np.ndarray,
        inputs: np.ndarray,
        errors: np.ndarray,
        curvatures: np.ndarray,
    ) -> None:
        active_ids, inverse = np.unique(set_ids, return_inverse=True)

        def sum_by_set(values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(inverse, row) for row in values], axis=-1)

        self.precision[active_ids] += np.stack(
            [sum_by_set(inputs * (curvatures * row)) for row in inputs], axis=1
        )
        step = np.linalg.solve(
            self.precision[active_ids], sum_by_set(inputs * errors)[..., None]
        )[..., 0]
        self.weights[active_ids] += step / np.maximum(
            1, np.abs(step).max(axis=1, keepdims=True) / MAX_STEP
        )

    def evidence(self) -> np.ndarray:
        """Return statistics to sum across learners; :meth:`adopt` turns the sum into their precision-weighted mean."""
        return np.concatenate(
            [self.precision, self.precision @ self.weights[..., None]], axis=2
        ).ravel()

    def adopt(self, stats: np.ndarray) -> None:
        stats = stats.reshape(*self.weights.shape, -1)
        self.precision = stats[..., :-1]
        self.weights = np.linalg.solve(self.precision, stats[..., -1:])[..., 0]


class Mixer:
    """Combines the predictors' logits using a weight set selected by a gate, then calibrates the sum per node.

    The gate encodes the longest context seen, its frequency, and whether it was always followed by the same bit.
    A context's reliability also depends on the previous byte and on the bit's position in the current byte. These
    select a second weight set, which is initialised to zero and fits the residual of the first.
    """

    def __init__(self, contexts: Contexts) -> None:
        self.contexts = contexts
        n = len(contexts.orders)
        initial_weights = np.tril(0.5 ** (np.arange(n + 1)[:, None] - np.arange(n)), -1)
        self.gated = OnlineNewton(
            np.repeat(initial_weights, 2 * CONFIDENCE_LEVELS, axis=0)
        )
        self.local = OnlineNewton(np.zeros((256 * 8, n)))
        self.refiner = OnlineNewton(np.zeros((256 * KNOTS, 1)))

    @property
    def learners(self) -> tuple[OnlineNewton, ...]:
        return self.gated, self.local, self.refiner

    def _consult(
        self, counters: list[Counters], events: np.ndarray, forget_one: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the node, bit value, predictor logits and both gates for each of the eight bits of each event."""
        history = self.contexts.history
        paths = (events[:, None] >> 8 * history | 256) >> np.arange(7, -1, -1)
        nodes = paths >> 1
        bits = (paths & 1).astype(np.float32).ravel()
        logits = np.empty((len(self.contexts.orders), len(bits)), np.float32)
        gates = np.zeros(len(bits), np.int32)
        for index, table in enumerate(counters):
            zeros, ones = table.seen(events)
            if forget_one:
                zeros, ones = zeros - (1 - bits), ones - bits
            logits[index] = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
            log2_count = ((zeros + ones).view(np.int32) >> 23) - 127
            level = (index + 1) * CONFIDENCE_LEVELS + np.minimum(
                log2_count, CONFIDENCE_LEVELS - 1
            )
            np.maximum(
                gates,
                (2 * level + (np.minimum(zeros, ones) == 0)) * (log2_count >= 0),
                out=gates,
            )
        previous_byte = events[:, None] << 8 >> 8 * history & 255
        return (
            nodes.ravel(),
            bits,
            logits,
            gates,
            (8 * previous_byte + np.arange(8)).ravel(),
        )

    def _refined(
        self, mixed: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the calibrated logits, with the lower knot and interpolation fraction of each."""
        position = np.clip(mixed + KNOTS // 2, 0, KNOTS - 1.001)
        knots = nodes * KNOTS + position.astype(np.int32)
        frac = position - np.floor(position)
        corrections = self.refiner.weights[:, 0].astype(np.float32)
        return (
            mixed
            + corrections.take(knots) * (1 - frac)
            + corrections[1:].take(knots) * frac,
            knots,
            frac,
        )

    def learn(
        self, counters: list[Counters], events: np.ndarray, counts: np.ndarray
    ) -> None:
        """Update the weights in mini-batches, predicting each training event from leave-one-out counts."""
        inputs = self._consult(counters, events, forget_one=True)
        for start in range(0, len(events), EVENTS_PER_MINIBATCH):
            stop = start + EVENTS_PER_MINIBATCH
            self._correct(
                [values[..., 8 * start : 8 * stop] for values in inputs],
                counts[start:stop],
            )

    def _correct(self, batch: list[np.ndarray], counts: np.ndarray) -> None:
        nodes, bits, logits, gates, local_gates = batch
        gated = self.gated.weigh(gates, logits)
        mixed = gated + self.local.weigh(local_gates, logits)
        calibrated, knots, frac = self._refined(mixed, nodes)

        def compute_derivatives(logit: np.ndarray) -> np.ndarray:
            prob = 0.5 + 0.5 * np.tanh(logit.astype(np.float64) / 2)
            return np.repeat(counts, 8) * np.stack([bits - prob, prob * (1 - prob)])

        self.gated.learn(gates, logits, *compute_derivatives(gated))
        self.local.learn(local_gates, logits, *compute_derivatives(mixed))
        knot_derivatives = np.tile(compute_derivatives(calibrated), 2) * np.append(
            1 - frac, frac
        )
        self.refiner.learn(
            np.append(knots, knots + 1), np.ones((1, 2 * len(bits))), *knot_derivatives
        )

    def cost(self, counters: list[Counters], events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's byte, in bits."""
        nodes, bits, logits, gates, local_gates = self._consult(
            counters, events, forget_one=False
        )
        mixed = self.gated.weigh(gates, logits) + self.local.weigh(local_gates, logits)
        error_logits = self._refined(mixed, nodes)[0] * (1 - 2 * bits)
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.reshape(-1, 8).sum(axis=1, dtype=np.float64) / np.log(2)
