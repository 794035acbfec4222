"""Tests for segmented exponential moving averages (EMAs) against the sequential recurrence."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions.smoothing import (
    INITIAL_STATE,
    SmoothingFactors,
    compute_ema_states,
    propagate_states,
    compute_transitions,
)

value_runs = st.lists(
    st.one_of(st.just(np.nan), st.integers(-10, 1000).map(float)),
    min_size=1,
    max_size=12,
)
nan_runs = st.integers(1, 400).map(lambda length: [np.nan] * length)
series = st.lists(st.one_of(value_runs, nan_runs), min_size=1, max_size=6)


def compute_reference_ewma(closes, alphas):
    averages, signal, decay_steps = None, 0.0, 1
    for close in closes:
        if np.isnan(close):
            decay_steps += 1
        else:
            weights = [(1 - alpha) ** decay_steps for alpha in alphas[:2]]
            previous = averages or [close, close]
            averages = [
                (w * ema + alpha * close) / (w + alpha)
                for w, ema, alpha in zip(weights, previous, alphas)
            ]
            decay_steps = 1
        fast, slow = averages or (0.0, 0.0)
        signal += alphas.signal * (fast - slow - signal)
        yield fast, slow, signal


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(series, min_size=1, max_size=3), st.tuples(*[st.integers(1, 200)] * 3))
def test_ema_matches_reference_for_any_segmentation(all_series, spans):
    alphas = SmoothingFactors(*(2 / (span + 1) for span in spans))
    segments = [
        segment for series_segments in all_series for segment in series_segments
    ]
    closes = np.concatenate(segments)
    starts = np.cumsum([0, *map(len, segments[:-1])])
    first_segment_indices = np.cumsum([0, *map(len, all_series[:-1])])

    start_states = propagate_states(
        compute_transitions(closes, starts, alphas),
        first_segment_indices,
        np.array(INITIAL_STATE),
        alphas,
    )
    expected = [
        state
        for series_segments in all_series
        for state in compute_reference_ewma(np.concatenate(series_segments), alphas)
    ]
    np.testing.assert_allclose(
        compute_ema_states(closes, starts, start_states, alphas)[:3].T,
        expected,
        rtol=0,
        atol=1e-10,
    )
