"""A hidden Markov model over integer symbols, vectorized across many sequences within a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from routetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)

# To bound memory, training splits sequences into segments of this length and processes blocks of this many symbols.
SEGMENT_LENGTH = 1024
_BLOCK_SYMBOLS = 1 << 19

# Pseudocount added to the expected start and transition counts to avoid zero probabilities.
_PRIOR_COUNT = 0.01

# Each state's emissions are smoothed toward the overall symbol frequencies with this many pseudo-observations.
_PRIOR_EMISSIONS = 2_000

# A high initial self-transition probability makes states first learn long-range properties, such as the language.
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities, indexed as ``start[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            0, 0.5, (len(frequencies), num_states)
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step on counts in the layout returned by :meth:`expected_counts`."""
        num_states = counts.shape[1]
        start_and_transitions = counts[: 1 + num_states] + _PRIOR_COUNT
        start_and_transitions /= start_and_transitions.sum(axis=1, keepdims=True)
        emissions = counts[1 + num_states :] + _PRIOR_EMISSIONS * frequencies[:, None]
        return cls(
            start_and_transitions[0],
            start_and_transitions[1:],
            emissions / emissions.sum(axis=0),
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step, returning a row of start counts, a transition row per state and an emission row per symbol."""
        lengths = np.diff(offsets)
        segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_LENGTH))
        sequence_ids = parent_indices(segment_offsets)
        starts = (
            offsets[sequence_ids]
            + (np.arange(len(sequence_ids)) - segment_offsets[sequence_ids])
            * SEGMENT_LENGTH
        )
        lengths = np.diff(starts, append=offsets[-1])
        counts = np.zeros((1 + len(self.start) + len(self.emissions), len(self.start)))
        longest_first = np.argsort(-lengths, kind="stable")
        for block in slice_by_size(lengths[longest_first], _BLOCK_SYMBOLS):
            counts += self._forward_backward(
                symbols, starts[longest_first[block]], lengths[longest_first[block]]
            )
        return counts

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each full sequence's exact log10 likelihood. The forward pass rescales every step to avoid underflow."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = offsets[longest_first]
        ones = np.ones(len(self.start))
        state_probs = np.tile(self.start, (len(lengths), 1))
        log_likelihoods = np.zeros(len(lengths))
        for step, num_active in enumerate(_count_active_sequences(lengths).tolist()):
            joint_probs = state_probs[:num_active] * self.emissions.take(
                symbols.take(starts[:num_active] + step), axis=0
            )
            scales = joint_probs @ ones
            log_likelihoods[:num_active] += np.log10(scales)
            state_probs = joint_probs @ self.transitions / scales[:, None]
        return log_likelihoods[np.argsort(longest_first)]

    def _forward_backward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute expected counts for segments sorted by descending length. Symbols are packed in time-major order."""
        num_active = _count_active_sequences(lengths)
        step_offsets = lengths_to_offsets(num_active)
        steps = [slice(*pair) for pair in pairwise(step_offsets.tolist())]
        observations = symbols.take(
            starts.take(concat_ranges(np.zeros_like(num_active), num_active))
            + parent_indices(step_offsets)
        ).astype(np.intp)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(len(self.start), np.float32)
        likelihoods = self.emissions.astype(np.float32).take(observations, axis=0)

        posteriors = np.empty_like(likelihoods)
        state_probs = np.tile(self.start.astype(np.float32), (len(starts), 1))
        for step in steps:
            state_probs = state_probs[: step.stop - step.start]
            likelihoods[step] /= (state_probs * likelihoods[step] @ ones)[:, None]
            state_probs = (
                np.multiply(state_probs, likelihoods[step], out=posteriors[step])
                @ transitions
            )

        transition_weights = np.zeros(transitions.shape)
        for next_step, step in pairwise(reversed(steps)):
            continuing_rows = slice(
                step.start, step.start + next_step.stop - next_step.start
            )
            transition_weights += posteriors[continuing_rows].T @ likelihoods[next_step]
            beta = likelihoods[next_step] @ transitions.T
            posteriors[continuing_rows] *= beta
            likelihoods[continuing_rows] *= beta
        emission_counts = np.column_stack(
            [
                np.bincount(observations, state_posteriors, len(self.emissions))
                for state_posteriors in posteriors.T
            ]
        )
        return np.vstack(
            [
                posteriors[steps[0]].sum(axis=0, dtype=float),
                transition_weights * transitions,
                emission_counts,
            ]
        )


def _count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return the number of sequences longer than ``t`` for each time step ``t``."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
