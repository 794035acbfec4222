"""Sample per-dish table counts in a Chinese restaurant process.

With discount d, the seating arrangements of c customers at t tables have total weight S(c, t), a generalised Stirling
number. A restaurant of strength s with T tables contributes the factor d**T * Gamma(s / d + T), which couples its
dishes. They are conditionally independent given an auxiliary variable g drawn from Gamma(s / d + T): a dish with parent
probability p has t tables with probability proportional to S(c, t) * (d * g * p)**t. The table counts of all dishes can
therefore be resampled at once.
"""

from __future__ import annotations

import numpy as np

from barloom.llm.arrays import ranges

_MAX_EXACT_CUSTOMERS = 256
_NUM_STD_DEVS = 6
_CHOICE_BATCH_SIZE = 1 << 18


class TableSampler:
    """Samples per-dish table counts for a fixed discount between 0 and 1."""

    def __init__(self, discount: float) -> None:
        self.discount = discount
        log_stirling = np.zeros(1)
        self.exact = np.zeros((_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 1))
        for customers in range(1, _MAX_EXACT_CUSTOMERS):
            existing_table_term = log_stirling + np.log(
                customers - discount * np.arange(1, customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(existing_table_term, -np.inf),
                np.append(-np.inf, log_stirling),
            )
            self.exact[customers + 1, 1 : customers + 1] = np.diff(log_stirling)

        # At the saddle point of its generating function, t * S(c, t + 1) / S(c, t) depends only on (t - 1) / (c - 1).
        grid = np.linspace(0, 1, 2049)[1:-1]
        saddle_complement = grid ** (1 / (1 - discount))
        ratios = (1 - saddle_complement**discount) / discount
        self.shares = np.concatenate(
            [[0], ratios * grid / (1 - saddle_complement), [1]]
        )
        self.ratios = np.concatenate([[1 / discount], ratios, [0]])
        self.choices = np.arange(1, _MAX_EXACT_CUSTOMERS)
        self.errors = (
            self._limit(_MAX_EXACT_CUSTOMERS, self.choices) - self.exact[-1, 1:-1]
        )

    def log_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return log(S(c, t + 1) / S(c, t)) for t < c.

        Up to 256 customers, this uses the exact recurrence. Above that, it uses the asymptotic limit minus an error
        term. The error is c**-d times a function of t / c**d, so it can be estimated from the last exact row.
        """
        result = self.exact[
            np.minimum(customers, _MAX_EXACT_CUSTOMERS),
            np.minimum(tables, _MAX_EXACT_CUSTOMERS),
        ]
        approx_indices = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
        scale = (_MAX_EXACT_CUSTOMERS / customers[approx_indices]) ** self.discount
        error = scale * np.interp(
            scale * (tables[approx_indices] + 0.5) - 0.5, self.choices, self.errors
        )
        result[approx_indices] = (
            self._limit(customers[approx_indices], tables[approx_indices]) - error
        )
        return result

    def draw(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count t for each dish, with probability proportional to S(customers, t) * rate**t."""
        tables = np.minimum(customers, 1)
        dishes_to_sample = np.flatnonzero(customers > 1)
        customers = customers[dishes_to_sample]
        log_rates = np.log(rates[dishes_to_sample])
        # The distribution is narrower than a Poisson, so its mass lies within a few times sqrt(mode) of the mode.
        modes = self._modes(customers, log_rates)
        radius = (_NUM_STD_DEVS * (np.sqrt(modes) + 1)).astype(np.int64)
        lower_bounds = np.maximum(modes - radius, 1)
        widths = np.minimum(modes + radius, customers) - lower_bounds + 1
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(widths) // _CHOICE_BATCH_SIZE)) + 1
        )
        for batch in filter(
            len, np.split(np.arange(len(dishes_to_sample)), split_points)
        ):
            dish_indices, candidates = ranges(lower_bounds[batch], widths[batch])
            log_ratios = (
                self.log_ratio(
                    customers[batch][dish_indices], np.maximum(candidates - 1, 1)
                )
                + log_rates[batch][dish_indices]
            )
            gumbel_scores = np.cumsum(log_ratios) - np.log(
                rng.standard_exponential(len(log_ratios))
            )
            is_max = (
                gumbel_scores
                == np.maximum.reduceat(
                    gumbel_scores, np.cumsum(widths[batch]) - widths[batch]
                )[dish_indices]
            )
            tables[dishes_to_sample[batch][dish_indices[is_max]]] = candidates[is_max]
        return tables

    def _limit(self, customers: np.ndarray | int, tables: np.ndarray) -> np.ndarray:
        return np.log(
            np.interp((tables - 1) / (customers - 1), self.shares, self.ratios) / tables
        )

    def _modes(self, customers: np.ndarray, log_rates: np.ndarray) -> np.ndarray:
        low = np.ones_like(customers)
        high = customers.copy()
        active = np.arange(len(customers))
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_increasing = (
                self.log_ratio(customers[active], middle) + log_rates[active] > 0
            )
            low[active[is_increasing]], high[active[~is_increasing]] = (
                middle[is_increasing] + 1,
                middle[~is_increasing],
            )
            active = active[low[active] < high[active]]
        return low
