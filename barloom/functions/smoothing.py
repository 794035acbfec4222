"""Exponential moving averages (EMAs), vectorised over many short segments. SQL windows cannot express the recurrence.

A state has four values: the fast and slow EMAs of the close, the signal line (the EMA of their difference), and the
gap (the ``silence`` field), which counts the rows since the last non-null close. Arrays hold concatenated segments,
and ``starts`` gives the start index of each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sentinel for a series with no close yet: a gap so large that the previous EMAs get zero weight.
NO_PRIOR_CLOSE_GAP = 1e18
INITIAL_STATE = (0.0, 0.0, 0.0, NO_PRIOR_CLOSE_GAP)


class SmoothingFactors(NamedTuple):
    """Weight (alpha) of the latest input in each EMA: 2 / (span + 1)."""

    fast: float
    slow: float
    signal: float


class SegmentTransition(NamedTuple):
    """Coefficients that map any initial state of each segment to its final state."""

    rows: np.ndarray
    leading_nulls: np.ndarray
    first_close: np.ndarray
    # The final state after a cold start from INITIAL_STATE.
    fast: np.ndarray
    slow: np.ndarray
    signal: np.ndarray
    silence: np.ndarray
    # Sensitivity of each final EMA, and of the final signal line, to a change in that EMA at the first close.
    fast_left: np.ndarray
    slow_left: np.ndarray
    fast_in_signal: np.ndarray
    slow_in_signal: np.ndarray


def compute_ema_states(
    close: np.ndarray,
    starts: np.ndarray,
    initial_state: np.ndarray,
    alphas: SmoothingFactors,
) -> np.ndarray:
    """Compute the state after every row, given each segment's initial state. A missing close is NaN."""
    is_missing = np.isnan(close)
    gap = _solve_linear_recurrence(is_missing, is_missing, starts, initial_state[3])
    elapsed_rows = _previous(gap, starts, initial_state[3]) + 1
    emas = []
    for alpha, initial_ema in zip(alphas[:2], initial_state):
        decay = np.where(is_missing, 1.0, _decay_factor(alpha, elapsed_rows))
        emas.append(
            _solve_linear_recurrence(
                decay, (1 - decay) * np.nan_to_num(close), starts, initial_ema
            )
        )
    signal = _solve_linear_recurrence(
        1 - alphas.signal, alphas.signal * (emas[0] - emas[1]), starts, initial_state[2]
    )
    return np.array([*emas, signal, gap])


def compute_transitions(
    close: np.ndarray, starts: np.ndarray, alphas: SmoothingFactors
) -> SegmentTransition:
    """Compute each segment's state transition independently of the preceding segments."""
    cold_state = np.array(INITIAL_STATE)
    ends = np.append(starts[1:], len(close)) - 1
    states = compute_ema_states(close, starts, cold_state, alphas)
    leading_nulls = np.add.reduceat(states[3] >= NO_PRIOR_CLOSE_GAP, starts)
    first_close_idx = np.minimum(starts + leading_nulls, ends)

    # Impulse response: the EMA of a 1 at the first close and 0 at the others shows how a change there decays.
    impulse = np.where(np.isnan(close), np.nan, 0.0)
    impulse[first_close_idx] += 1
    ema_responses = compute_ema_states(impulse, starts, cold_state, alphas)[:2]
    signal_responses = [
        _solve_linear_recurrence(
            1 - alphas.signal, alphas.signal * response, starts, 0.0
        )[ends]
        for response in ema_responses
    ]
    first_close = np.nan_to_num(close[first_close_idx])
    return SegmentTransition(
        ends - starts + 1,
        leading_nulls,
        first_close,
        *states[:, ends],
        *ema_responses[:, ends],
        *signal_responses,
    )


def propagate_states(
    transition: SegmentTransition,
    starts: np.ndarray,
    initial_state: np.ndarray,
    alphas: SmoothingFactors,
) -> np.ndarray:
    """Compute the initial state of each segment. Here ``starts`` marks the first segment of each series."""

    def propagate(
        decay: np.ndarray, inputs: np.ndarray, initial: np.ndarray
    ) -> np.ndarray:
        return _previous(
            _solve_linear_recurrence(decay, inputs, starts, initial), starts, initial
        )

    all_null = transition.leading_nulls == transition.rows
    gap = propagate(
        all_null,
        np.where(all_null, transition.rows, transition.silence),
        initial_state[3],
    )

    def propagate_ema(
        alpha: float, cold_ema: np.ndarray, response: np.ndarray, initial: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's initial EMA and the EMA's difference from a cold start at the first close."""
        decay = _decay_factor(alpha, gap + transition.leading_nulls + 1)
        initial_ema = propagate(
            np.where(all_null, 1.0, response * decay),
            cold_ema - response * decay * transition.first_close,
            initial,
        )
        return initial_ema, decay * (initial_ema - transition.first_close)

    fast, fast_delta = propagate_ema(
        alphas.fast, transition.fast, transition.fast_left, initial_state[0]
    )
    slow, slow_delta = propagate_ema(
        alphas.slow, transition.slow, transition.slow_left, initial_state[1]
    )
    signal_decay = 1 - alphas.signal
    leading_null_term = (fast - slow) * (
        signal_decay ** (transition.rows - transition.leading_nulls)
        - signal_decay**transition.rows
    )
    observed_term = (
        transition.signal
        + transition.fast_in_signal * fast_delta
        - transition.slow_in_signal * slow_delta
    )
    return np.array(
        [
            fast,
            slow,
            propagate(
                signal_decay**transition.rows,
                leading_null_term + observed_term,
                initial_state[2],
            ),
            gap,
        ]
    )


def _decay_factor(alpha: float, elapsed_rows: np.ndarray) -> np.ndarray:
    """Return the weight of the previous EMA when a close arrives ``elapsed_rows`` rows after the last one."""
    old_weight = (1 - alpha) ** elapsed_rows
    return old_weight / (old_weight + alpha)


def _previous(
    values: np.ndarray, starts: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[starts] = initial
    return shifted


def _solve_linear_recurrence(
    decay: np.ndarray | float,
    inputs: np.ndarray,
    starts: np.ndarray,
    initial: np.ndarray | float,
) -> np.ndarray:
    """Solve ``y[t] = decay[t] * y[t - 1] + inputs[t]`` with a prefix scan that doubles its stride at each step."""
    values = inputs.astype(float)
    decay = np.broadcast_to(decay, values.shape).astype(float)
    values[starts] += decay[starts] * initial
    decay[starts] = 0
    stride = 1
    while decay.any():
        values[stride:] += decay[stride:] * values[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values
