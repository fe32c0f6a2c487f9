"""Tests for the NumPy kernel: parity with pandas and consistency across code paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from barscreen.functions import kernel

values = st.one_of(st.just(np.nan), st.integers(0, 3).map(float), st.floats(1, 100))
series_strategy = st.lists(
    st.lists(values, min_size=1, max_size=30), min_size=1, max_size=4
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def concatenate_series(series_list):
    start_mask = np.concatenate([np.arange(len(series)) == 0 for series in series_list])
    return np.concatenate(series_list), start_mask


@deterministic_settings
@given(series_strategy, st.sampled_from([1, 3, 5, 12]))
def test_smoothing_matches_pandas(series_list, m):
    expected = [
        pd.Series(series).ewm(com=m - 1, adjust=False).mean() for series in series_list
    ]
    assert_allclose(
        kernel.exponential_smooth(*concatenate_series(series_list), m)[0],
        np.concatenate(expected),
        1e-12,
    )


@deterministic_settings
@given(series_strategy, st.integers(1, 6))
def test_rsv_matches_pandas(series_list, n):
    def compute_reference_rsv(prices):
        window = prices.rolling(n)
        return (prices - window.min()) / (window.max() - window.min()) * 100

    prices, start_mask = concatenate_series(series_list)
    expected = np.concatenate(
        [compute_reference_rsv(pd.Series(series)) for series in series_list]
    )
    assert_array_equal(
        kernel.compute_rsv(prices, prices, prices, start_mask, n), expected
    )


def test_smoothing_constant_series_has_no_floating_point_drift():
    smoothed, _ = kernel.exponential_smooth(
        *concatenate_series([np.full(9000, 0.1 + 0.2)]), 3
    )
    assert set(smoothed) == {0.1 + 0.2}


def test_smoothing_treats_infinities_as_missing():
    smoothed, gaps = kernel.exponential_smooth(
        *concatenate_series([[np.inf, 4, -np.inf, np.nan, 13]]), 2
    )
    assert_allclose(smoothed, [np.nan, 4, 4, 4, (4 / 8 + 13 / 2) / (1 / 8 + 1 / 2)])
    assert list(gaps[1:]) == [0, 1, 2, 0]


@pytest.mark.parametrize("m", [1, 3, 5000])
@pytest.mark.parametrize(
    "lengths", [[20_000], [1, 255, 256, 257, 9000, 3, 700], [5] * 2000]
)
def test_vectorised_smoothing_matches_sequential_exactly(monkeypatch, m, lengths):
    rng = np.random.default_rng(m)
    inputs, start_mask = concatenate_series(
        [rng.uniform(-50, 150, length) for length in lengths]
    )
    inputs[rng.random(len(inputs)) < 0.1] = np.nan
    inputs[3000:4500] = 100
    vectorised, _ = kernel.exponential_smooth(inputs, start_mask, m)
    monkeypatch.setattr(kernel, "_VECTORISE_FROM", np.inf)
    assert_array_equal(vectorised, kernel.exponential_smooth(inputs, start_mask, m)[0])


@deterministic_settings
@given(st.lists(values, min_size=1, max_size=40), st.integers(0, 40), st.integers(1, 5))
def test_resuming_at_any_index_matches_full_run(prices, split_index, n):
    def run_kernel(lookback, new_prices, k=np.nan, d=np.nan, gap=0):
        combined = np.append(lookback, new_prices)
        new_prices = np.array(new_prices)
        sizes = np.array([len(combined)]), np.array([len(new_prices)])
        return combined, *kernel.resume(
            combined, combined, new_prices, *sizes, n=n, m=3, k=k, d=d, gap=gap
        )

    _, expected_k, expected_d, _ = run_kernel([np.nan], prices)
    history, first_k, first_d, gap = run_kernel([np.nan], prices[:split_index])
    _, resumed_k, resumed_d, _ = run_kernel(
        history[-n:], prices[split_index:], first_k[-1], first_d[-1], gap
    )
    assert_array_equal(np.append(first_k, resumed_k[1:]), expected_k)
    assert_array_equal(np.append(first_d, resumed_d[1:]), expected_d)
