"""A character-level BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

Tags use the BIO scheme: 0 is outside any span, and label k has begin tag 2k + 1 and inside tag 2k + 2. In all arrays
the batch of windows is the last axis and the direction axis precedes the features, so each time step takes only a few
vectorized operations.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from lakeweir.llm.adam import Adam
from lakeweir.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from lakeweir.llm.texts import flatten_code_points

WINDOW, OVERLAP = 384, 48
_BATCH_WINDOWS = 768
_FORBIDDEN_SCORE = -30.0
_MAX_GRADIENT = 5.0

# The vocabulary is case-folded ASCII, with one symbol for all digits and one for whitespace. Every non-ASCII
# character maps to DEL.
_SYMBOLS = np.frombuffer(
    bytes(range(128)).lower().translate(bytes.maketrans(b"123456789", b"0" * 9)),
    np.uint8,
)
_SYMBOLS = np.maximum(_SYMBOLS, ord(" "))
PADDING = ord(" ")


def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all texts, and their offsets."""
    code_points, offsets = flatten_code_points(texts)
    return _SYMBOLS[np.minimum(code_points, 127).astype(np.uint8)], offsets


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF span tagger.

    ``gates`` maps a direction's hidden state, the symbol embedding and a bias term to the input, forget and output
    gates and the candidate cell state. ``emissions`` maps both hidden states to tag scores, and ``transitions[a, b]``
    scores the transition from tag a to tag b.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_labels: int,
        hidden: int = 12,
        embedded: int = 8,
        dtype: type = np.float32,
    ) -> Self:
        """Initialize a tagger with small random weights. It predicts no spans until trained."""
        rng = np.random.default_rng(0)
        num_tags = 2 * num_labels + 1
        gates = rng.normal(0, 0.3, (2, 4 * hidden, hidden + embedded + 1))
        gates[:, hidden : 2 * hidden, -1] = 2
        transitions = np.zeros((num_tags, num_tags))
        transitions[0, 0] = 2
        for inside_tag in range(2, num_tags, 2):
            transitions[:, inside_tag] = _FORBIDDEN_SCORE
            transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 1
        weights = (
            rng.normal(0, 1, (embedded, 128)),
            gates,
            rng.normal(0, 0.05, (2, num_tags, hidden)),
            transitions,
        )
        return cls(*(array.astype(dtype) for array in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.gates, self.emissions, self.transitions]

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int) -> None:
        """Train on ``steps`` batches of symbols and their tags."""
        optimizer = Adam(self.parameters, rate=0.04, steps=steps)
        for _, (symbols, tags) in zip(range(steps), batches):
            gradients = self.loss_and_gradients(symbols, tags)[1]
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            optimizer.update(
                [gradient / max(1, norm / _MAX_GRADIENT) for gradient in gradients]
            )

    def spans(
        self, texts: list[str], triggers: Sequence[str] = ()
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the row, label, start and end of every span predicted in the full texts.

        If ``triggers`` are given, spans that contain none of them may be omitted to avoid decoding their windows. All
        other spans are unaffected, regardless of length. Triggers are matched as symbols, so a digit matches any digit.
        """
        symbols, offsets = encode_texts(texts)
        tags = self._tag_texts(symbols, offsets, triggers)
        labels = (tags + 1) // 2
        start_mask = run_start_mask(labels) | (tags % 2 == 1)
        start_mask[offsets[offsets < len(tags)]] = True
        starts, lengths = run_starts_and_lengths(start_mask)
        starts, lengths = starts[labels[starts] > 0], lengths[labels[starts] > 0]
        rows = np.searchsorted(offsets, starts, "right") - 1
        local_starts = starts - offsets[rows]
        return zip(
            rows.tolist(),
            (labels[starts] - 1).tolist(),
            local_starts.tolist(),
            (local_starts + lengths).tolist(),
        )

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window."""
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.gates.dtype
        )
        for step, (_, _, _, states) in enumerate(self._unroll(symbols)):
            forward, backward = self.emissions @ states
            scores[step] += forward
            scores[~step] += backward
        tags = np.zeros(symbols.shape, np.int8)
        is_candidate = self._may_hold_span(scores)
        if is_candidate.any():
            tags[:, is_candidate] = self._viterbi(scores.compress(is_candidate, axis=2))
        return tags

    def _may_hold_span(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that may contain a span.

        A window is pruned when an upper bound shows that no run of span tags can outscore the all-outside path.
        """
        deltas = self.transitions - self.transitions[0, 0]
        enter_score = deltas[0, 1:].max()
        stay_score = deltas[1:, 1:].max()
        exit_score = deltas[1:, 0].max()
        gains = scores[:, 1:].max(axis=1) - scores[:, 0]
        for step in range(1, len(gains)):
            gains[step] += np.maximum(gains[step - 1] + stay_score, enter_score)
        gains[:-1] += exit_score
        return gains.max(axis=0) >= 0

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        for step in range(1, len(scores)):
            scores[step] += (
                scores[step - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = np.empty(scores[:, 0].shape, np.int8)
        tags[-1] = scores[-1].argmax(axis=0)
        for step in reversed(range(len(scores) - 1)):
            tags[step] = (
                scores[step] + self.transitions.take(tags[step + 1], axis=1)
            ).argmax(axis=0)
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log-likelihood of the windows' tags, and its gradient for each parameter."""
        inputs, gates, cells, states = (
            np.stack(part) for part in zip(*self._unroll(symbols))
        )
        scores = self.emissions @ states
        loss, d_scores, d_transitions = _crf_loss(
            scores[:, 0] + scores[::-1, 1], self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.emissions.swapaxes(1, 2) @ d_scores

        hidden = states.shape[2]
        tanh_cells = np.tanh(cells)
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        partials = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * out_gate * (1 - out_gate),
        ]
        d_gates = np.concatenate([*partials, in_gate * (1 - candidate**2)], axis=2)
        state_wrt_cell = out_gate * (1 - tanh_cells**2)
        d_inputs = np.empty_like(inputs)
        d_state = d_cell = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            d_state = d_state + d_outputs[step]
            d_cell = d_cell + d_state * state_wrt_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[step] = self.gates.swapaxes(1, 2) @ d_gates[step]
            d_state = d_inputs[step, :, :hidden]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]
        ).swapaxes(0, 1)
        return loss, [
            np.stack(
                [
                    np.bincount(symbols.ravel(), d_feature.ravel(), 128)
                    for d_feature in d_embedded
                ]
            ),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_scores @ states.swapaxes(2, 3)).sum(axis=0),
            d_transitions,
        ]

    def _unroll(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gates, cell states and hidden states. The second direction runs in reverse."""
        hidden = self.emissions.shape[2]
        embedded = np.vstack([self.embeddings, np.ones_like(self.embeddings[:1])]).take(
            symbols, axis=1
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
        weights = self.gates.copy()
        weights[:, : 3 * hidden] /= 2
        states = cells = np.zeros((2, hidden, symbols.shape[1]), weights.dtype)
        for step in range(len(symbols)):
            inputs = np.empty((2, weights.shape[2], symbols.shape[1]), weights.dtype)
            inputs[:, :hidden], inputs[0, hidden:], inputs[1, hidden:] = (
                states,
                embedded[:, step],
                embedded[:, ~step],
            )
            gates = weights @ inputs
            np.tanh(gates, out=gates)
            gates[:, : 3 * hidden] += 1
            gates[:, : 3 * hidden] *= 0.5
            cells = gates[:, hidden : 2 * hidden] * cells
            cells += gates[:, :hidden] * gates[:, 3 * hidden :]
            states = np.tanh(cells)
            states *= gates[:, 2 * hidden : 3 * hidden]
            yield inputs, gates, cells, states

    def _tag_texts(
        self, symbols: np.ndarray, offsets: np.ndarray, triggers: Sequence[str]
    ) -> np.ndarray:
        """Decode overlapping windows of the texts, and splice them into one tag per symbol.

        Windows are decoded independently: first those containing a trigger, then those that a span extends into.
        """
        lengths = np.diff(offsets)
        stride = WINDOW - OVERLAP
        counts = np.where(
            lengths > 0, np.maximum(1, -(-(lengths - OVERLAP) // stride)), 0
        )
        rows = lengths_to_segment_ids(counts)
        starts = offsets[rows] + stride * concat_ranges(np.zeros_like(counts), counts)
        sizes = np.minimum(WINDOW, offsets[rows + 1] - starts)
        nonfinal_idx = np.flatnonzero(rows[:-1] == rows[1:])

        tags = np.zeros((len(starts), WINDOW), np.int8)
        is_decoded = np.zeros(len(starts), bool)
        pending = (
            _find_trigger_windows(triggers, symbols, starts, starts + sizes)
            if triggers
            else np.arange(len(starts))
        )
        radius = 1
        while len(pending):
            for batch in np.array_split(pending, 1 + len(pending) // _BATCH_WINDOWS):
                tags[batch] = self.decode(
                    _build_padded_windows(symbols, starts[batch], sizes[batch])
                ).T
            is_decoded[pending] = True
            frontier = nonfinal_idx[
                is_decoded[nonfinal_idx] != is_decoded[nonfinal_idx + 1]
            ]
            crossings = frontier[
                tags[frontier, stride:].any(axis=1)
                | tags[frontier + 1, :OVERLAP].any(axis=1)
            ]
            # Double the radius on each pass so that even a span covering many windows needs few passes.
            neighbors = crossings[:, None] + np.arange(1 - radius, 1 + radius)
            pending = np.intersect1d(neighbors, np.flatnonzero(~is_decoded))
            radius = 2 * radius

        splice_points = find_splice_points(
            tags[nonfinal_idx, stride:], tags[nonfinal_idx + 1, :OVERLAP]
        )
        keep_starts = np.zeros_like(sizes)
        positions = np.arange(WINDOW)
        sizes[nonfinal_idx], keep_starts[nonfinal_idx + 1] = (
            stride + splice_points,
            splice_points,
        )
        return tags[(positions >= keep_starts[:, None]) & (positions < sizes[:, None])]


def _build_padded_windows(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build a batch of windows, each right-padded to ``WINDOW`` symbols."""
    positions = np.arange(WINDOW)[:, None]
    return np.where(
        positions < sizes, symbols.take(starts + positions, mode="clip"), PADDING
    )


def _find_trigger_windows(
    triggers: Sequence[str], symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices of the windows in which a trigger starts."""
    has_trigger = np.zeros(len(starts), bool)
    for trigger in triggers:
        first, *rest = encode_texts([trigger])[0]
        matches = np.flatnonzero(symbols == first)
        for shift, symbol in enumerate(rest, 1):
            matches = matches[symbols.take(matches + shift, mode="clip") == symbol]
        has_trigger |= np.searchsorted(matches, starts) < np.searchsorted(matches, ends)
    return np.flatnonzero(has_trigger)


def find_splice_points(left_tags: np.ndarray, right_tags: np.ndarray) -> np.ndarray:
    """Return the position in each overlap at which to switch to the next window's tags.

    Picks the position closest to the midpoint where both windows agree, since splicing two paths at a shared tag
    yields a valid path. Falls back to the midpoint if they never agree.
    """
    width = left_tags.shape[1]
    return (
        np.abs(np.arange(width) - width // 2) + width * (left_tags != right_tags)
    ).argmin(axis=1)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the linear-chain CRF loss and its score and transition gradients using scaled forward-backward."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions.astype(np.float64))
    batch_size = tags.shape[1]
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for step in range(len(tags)):
        forward[step] = exp_scores[step] * (
            exp_trans.T @ forward[step - 1] if step else 1
        )
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales[:, None]
    for step in reversed(range(1, len(tags))):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])
    is_gold = np.arange(len(exp_trans))[:, None] == tags[:, None]
    gold_counts = np.bincount(
        (tags[:-1] * len(exp_trans) + tags[1:]).ravel(), minlength=exp_trans.size
    ).reshape(exp_trans.shape)
    expected_counts = exp_trans * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum() - scores[is_gold].sum() - (gold_counts * transitions).sum()
    )
    d_scores = ((forward * backward - is_gold) / batch_size).astype(transitions.dtype)
    return loss / batch_size, d_scores, (expected_counts - gold_counts) / batch_size
