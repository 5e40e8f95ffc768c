"""Gibbs sampling steps for the Chinese restaurant process of a Pitman-Yor prior.

Predictions depend on a seating arrangement only through each dish's table count. That count is therefore sampled from
its conditional distribution, with the arrangements marginalised out using generalised Stirling numbers (Teh, "A
Bayesian Interpretation of Interpolated Kneser-Ney", 2006; Buntine and Hutter, 2010).

The probability of a new table grows with a restaurant's total table count, which couples its dishes. Conditioned on
an auxiliary gamma variable (see ``draw_appetites``), they are independent (Pitman and Yor, 1997, Proposition 21) and
can be resampled in parallel.
"""

from __future__ import annotations

import math

import numpy as np

STRENGTH_GRID = 2.0 ** np.arange(-2, 16)
CONTOUR_POINTS = 64
SAMPLE_BATCH_SIZE = 2**18


class SeatingSampler:
    """Sampler for a fixed ``discount``. Caches Stirling numbers up to ``cached`` customers; samples are unaffected."""

    def __init__(self, discount: float, cached: int = 1024):
        self.discount = discount
        self._cache = stirling_table(cached, discount)

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the log generalised Stirling numbers for the given customer and table counts."""
        log_weights = self._cache.take(
            customers * len(self._cache) + tables, mode="clip"
        )
        if len(uncached := np.flatnonzero(customers >= len(self._cache))):
            log_weights[uncached] = stirling_integral(
                customers[uncached], tables[uncached], self.discount
            )
        return log_weights

    def draw_appetites(
        self, strength: float, tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its table count.

        A dish's new-table weight is this variable times the dish's probability under the parent distribution.
        """
        return self.discount * rng.gamma(strength / self.discount + tables)

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count t exactly, weighted by its Stirling number times ``new_table_weight ** t``.

        The distribution is log-concave in t, so the line through any two adjacent points is an upper bound on the log
        probability. One such line on each side of the likely values forms the envelope for rejection sampling.
        """
        tables = np.minimum(customers, 1)
        dishes = np.flatnonzero(customers > 1)
        max_tables = customers[dishes]
        log_weight = np.log(new_table_weight[dishes])

        def log_prob(idx: np.ndarray | slice, t: np.ndarray) -> np.ndarray:
            return self.log_stirling(max_tables[idx], t) + t * log_weight[idx]

        mean, std = self._likely_tables(max_tables, log_weight)
        left, right = (
            np.clip(mean + offset, 1, max_tables - 1).astype(np.int64)
            for offset in (-std, std + 1)
        )
        split, heights, slopes = (left + right + 1) // 2, [], []
        for point, edge, direction in ((left, split, -1), (right, split + 1, 1)):
            height = log_prob(slice(None), point)
            slope = log_prob(slice(None), point + 1) - height + 1e-300
            heights.append(height + slope * (edge - point))
            slopes.append(slope * direction)
        spans = np.expm1(slopes[0] * split), np.expm1(slopes[1] * (max_tables - split))
        log_lower, log_upper = (
            h + np.log(span / np.expm1(slope))
            for h, span, slope in zip(heights, spans, slopes)
        )
        heights, slopes, spans = map(np.concatenate, (heights, slopes, spans))

        idx = np.arange(len(dishes))
        while len(idx):
            is_upper = rng.logistic(size=len(idx)) < log_upper[idx] - log_lower[idx]
            segment = idx + is_upper * len(dishes)
            steps = (
                np.log1p(rng.random(len(idx)) * spans[segment]) / slopes[segment]
            ).astype(np.int64)
            t = tables[dishes[idx]] = np.clip(
                split[idx] + np.where(is_upper, 1 + steps, -steps), 1, max_tables[idx]
            )
            idx = idx[
                rng.exponential(size=len(idx))
                < heights[segment] + slopes[segment] * steps - log_prob(idx, t)
            ]
        return tables

    def _likely_tables(
        self, customers: np.ndarray, log_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return saddle-point estimates of the table count's mean and standard deviation.

        These only position the envelope, so they affect sampling speed but not correctness.
        """
        log_odds = target = np.log(customers) - log_weight
        for _ in range(7):
            odds = np.exp(log_odds.clip(max=100))
            residual = (
                target - log_odds + self.discount * np.maximum(np.log1p(odds), log_odds)
            )
            log_odds = log_odds + residual / (1 - self.discount * odds / (1 + odds))
        odds = np.exp(log_odds.clip(max=100))
        mean = (
            np.exp(log_weight)
            / self.discount
            * -np.expm1(-self.discount * np.log1p(odds))
        )
        return mean, np.sqrt(
            np.maximum(mean - customers / (1 + (1 - self.discount) * odds), 0)
        )

    def draw_masses(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        new_table_weight: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a restaurant's unnormalised dish probabilities, given its seating and auxiliary gamma variable.

        Occupied tables have gamma weights. The unoccupied ones sum to an exponentially tilted stable variable, which
        is split into parts small enough for rejection sampling with Kanter's (1975) formula.
        """
        discount = self.discount
        masses = rng.gamma(customers - self.discount * tables)
        n_parts = math.ceil(new_table_weight / discount)
        scale = (new_table_weight / discount / n_parts) ** (1 / discount)
        for start in range(0, n_parts * len(masses), SAMPLE_BATCH_SIZE):
            dishes = (
                np.arange(start, min(start + SAMPLE_BATCH_SIZE, n_parts * len(masses)))
                // n_parts
            )
            while len(dishes):
                angle, (exp_sample, limit) = np.pi * (
                    1 - rng.random(len(dishes))
                ), rng.exponential(1, (2, len(dishes)))
                sine = np.sin(angle)
                tail = (np.sin((1 - discount) * angle) / (sine * exp_sample)) ** (
                    1 / discount - 1
                )
                stable = scale * np.sin(discount * angle) / sine * tail
                np.add.at(masses, dishes[stable < limit], stable[stable < limit])
                dishes = dishes[~(stable < limit)]
        return masses


def stirling_table(max_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of log Stirling numbers, indexed by ``[customers, tables]``, using their recurrence."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[0, 0] = 0.0
    for n in range(max_customers):
        table[n + 1, 1:] = table[n, :-1]
        t = np.arange(1, n + 1)
        existing_table_term = table[n, t] + np.log(n - discount * t)
        table[n + 1, t] = np.logaddexp(table[n + 1, t], existing_table_term)
    return table


def stirling_integral(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log Stirling numbers for n customers at t tables, in time independent of n and t.

    Up to (n - 1)! / (t - 1)!, each is the coefficient of z^(n - 1) in u^(t - 1) u', where u = (1 - (1 - z)^d) / d.
    Its Cauchy integral is evaluated over s = -log z, along a Talbot (1979) contour that passes near the saddle point.
    """
    n = customers[:, None].astype(float)
    t = tables[:, None].astype(float)

    def saddle_power(s: np.ndarray) -> np.ndarray:
        """Return the power of z whose saddle point is at s, with a margin to keep the contour off the branch point."""
        return (
            (t - 1) * discount / np.expm1(-discount * np.log1p(-np.exp(-s)))
            + 4
            - discount
        ) / np.expm1(s)

    low = np.full(n.shape, -33.0)
    high = np.full(n.shape, 4.0)
    for _ in range(32):
        middle = (low + high) / 2
        below_saddle = saddle_power(np.exp(middle)) > n
        low = np.where(below_saddle, middle, low)
        high = np.where(below_saddle, high, middle)
    saddle = np.exp(low)
    width = np.minimum(saddle, 1)
    curvature = (
        (saddle_power(saddle - width / 100) - saddle_power(saddle + width / 100))
        * 50
        * width
    )
    step = np.minimum(np.pi, 14 / np.sqrt(curvature)) / CONTOUR_POINTS
    angle = step * (np.arange(CONTOUR_POINTS) + 0.5)
    cotangent = 1 / np.tan(angle)
    s = saddle + width * (angle * cotangent - 1 + 1j * angle)

    # NumPy's complex log1p loses precision for small z, so compute log(1 - z) with arctanh in that range.
    log_1mz = np.log(-np.expm1(-s))
    is_small = s.real > 1
    log_1mz[is_small] = -2 * np.arctanh(1 / (2 * np.exp(s[is_small]) - 1))
    exponent = (
        (t - 1) * np.log(-np.expm1(discount * log_1mz) / discount)
        + (discount - 1) * log_1mz
        + (n - 1) * s
    )
    peak = exponent.real[:, :1]
    direction = 1 + 1j * (angle * (1 + cotangent**2) - cotangent)
    integral = (np.exp(exponent - peak) * direction * (width * step / np.pi)).real.sum(
        axis=1
    )
    log_factorial_ratios = [
        math.lgamma(a) - math.lgamma(b)
        for a, b in zip(customers.tolist(), tables.tolist())
    ]
    return np.where(
        customers == tables, 0.0, peak[:, 0] + np.log(integral) + log_factorial_ratios
    )


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> list[float]:
    """Return the log likelihood of the per-restaurant totals for each value in ``STRENGTH_GRID``, up to a constant."""

    def log_rising(start: float, values: np.ndarray, counts: np.ndarray) -> float:
        return (
            np.fromiter(map(math.lgamma, (start + values).tolist()), float)
            - math.lgamma(start + 1)
        ) @ counts

    n_hist, t_hist = (
        np.unique(totals[customers > 0], return_counts=True)
        for totals in (customers, tables)
    )
    return [
        log_rising(strength / discount, *t_hist) - log_rising(strength, *n_hist)
        for strength in STRENGTH_GRID
    ]


def sample_strength(log_likelihoods: np.ndarray, rng: np.random.Generator) -> float:
    weights = np.exp(log_likelihoods - log_likelihoods.max())
    return float(rng.choice(STRENGTH_GRID, p=weights / weights.sum()))
