"""Characteristic time scales of phases, modelled as a Gaussian mixture over log10(duration)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, expr, floor

from phaselens.analysis.durations import select_state_durations
from phaselens.functions.phase import STATES
from phaselens.learning.convergence import warn_unconverged
from phaselens.operators.joins import lookup_join
from phaselens.sources.versioned import empty_dataframe

_BINS_PER_DECADE = 64

# Timers and timeouts give many phases an identical duration. This floor keeps a component from collapsing onto it.
_MIN_SIGMA = 0.02

_MAX_ITERATIONS = 20_000
_TOLERANCE = 1e-7

_FIT_SCHEMA = "state string, lo double, hi double, weight array<double>, mu array<double>, sigma array<double>"


class Mixture(NamedTuple):
    """The weight, mean and standard deviation of each Gaussian component."""

    weight: np.ndarray
    mu: np.ndarray
    sigma: np.ndarray


def fit_time_scales(phases: DataFrame, n_components: int = 3) -> DataFrame:
    """Fit a mixture per state and return its components by ascending `mu`, with the mean log-likelihood of all `n` values.

    The first pass aggregates positive durations into moments over narrow bins, at most about 1,200
    per state given the bigint range. Expectation-maximisation then runs on the bins instead of the
    full trace. A second pass scores the fit on the exact values. States with fewer than three distinct
    values are excluded.
    """
    log_durations = select_state_durations(phases.filter("duration > 0")).selectExpr(
        "state", "log10(duration) AS x"
    )
    moments = (
        "count(*) AS n",
        "avg(x) AS mean",
        "var_pop(x) AS variance",
        "min(x) AS lo",
        "max(x) AS hi",
    )
    bins = (
        log_durations.groupBy("state", floor(col("x") * _BINS_PER_DECADE))
        .agg(*map(expr, moments))
        .collect()
    )

    bins_by_state = ([row for row in bins if row.state == state] for state in STATES)
    fit_rows = [
        _fit_state(state_bins, n_components)
        for state_bins in bins_by_state
        if state_bins
    ]
    spark = phases.sparkSession
    fits = (
        spark.createDataFrame(pa.Table.from_pylist(fit_rows), _FIT_SCHEMA)
        if fit_rows
        else empty_dataframe(spark, _FIT_SCHEMA)
    )

    scores = _score_fits(
        lookup_join(log_durations, fits, ["state"], table_rows=len(STATES)),
        n_components,
    ).filter("is_varied")
    exploded = scores.join(fits, "state").selectExpr(
        "*", "posexplode(arrays_zip(weight, mu, sigma)) AS (component, part)"
    )
    return exploded.select("state", "component", "n", "part.*", "mean_loglik")


def fit_binned(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray, n_components: int
) -> Mixture:
    """Run expectation-maximisation from several initialisations and return the best fit. Bins must be in ascending order."""
    bin_weights = counts / counts.sum()
    sigma = max(
        np.sqrt(bin_weights @ (variances + (means - bin_weights @ means) ** 2)),
        _MIN_SIGMA,
    )

    def init_mixture(tail_quantile: float, min_scale: float) -> Mixture:
        initial_means = np.interp(
            np.linspace(tail_quantile, 1 - tail_quantile, n_components),
            np.cumsum(bin_weights),
            means,
        )
        return Mixture(
            np.full(n_components, 1 / n_components),
            initial_means,
            sigma * np.linspace(min_scale, 0.7, n_components),
        )

    initial_mixtures = (
        init_mixture(tail_quantile, min_scale)
        for tail_quantile in (0.02, 0.2, 0.45)
        for min_scale in (0.3, 0.7)
    )
    _, best = max(
        (
            _run_em(bin_weights, means, variances, mixture)
            for mixture in initial_mixtures
        ),
        key=lambda run: run[0],
    )
    return Mixture(*(parameter[np.argsort(best.mu)] for parameter in best))


def _run_em(
    bin_weights: np.ndarray, means: np.ndarray, variances: np.ndarray, mixture: Mixture
) -> tuple[float, Mixture]:
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        squared_deviations = variances + (means - mixture.mu[:, None]) ** 2
        log_joint = np.log(mixture.weight / mixture.sigma)[
            :, None
        ] - squared_deviations / (2 * mixture.sigma[:, None] ** 2)
        max_log_joint = log_joint.max(axis=0)
        joint = np.exp(np.maximum(log_joint - max_log_joint, -35))
        log_density = max_log_joint + np.log(joint.sum(axis=0))
        weighted_responsibilities = joint * (bin_weights / joint.sum(axis=0))
        weight = weighted_responsibilities.sum(axis=1)
        mu = weighted_responsibilities @ means / weight
        variance = (
            weighted_responsibilities * (variances + (means - mu[:, None]) ** 2)
        ).sum(axis=1) / weight
        mixture = Mixture(
            weight / weight.sum(), mu, np.maximum(np.sqrt(variance), _MIN_SIGMA)
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = bin_weights @ log_density
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
    else:
        warn_unconverged("the duration mixture", _MAX_ITERATIONS)
    return log_likelihood, mixture


def _fit_state(bins: list[Row], n_components: int) -> dict:
    """Fit a mixture to one state's bins and return a row matching `_FIT_SCHEMA`."""
    sorted_bins = sorted(
        (row.mean, row.variance, row.n, row.lo, row.hi) for row in bins
    )
    means, variances, counts, minima, maxima = np.array(sorted_bins).T
    mixture = fit_binned(counts, means, variances, n_components)
    return {
        "state": bins[0].state,
        "lo": minima.min(),
        "hi": maxima.max(),
        **mixture._asdict(),
    }


def _score_fits(values_with_fits: DataFrame, n_components: int) -> DataFrame:
    """Compute `n`, `mean_loglik` and `is_varied` (at least three distinct values) for each state."""
    log_terms = [
        f"ln(weight[{i}] / sigma[{i}]) - pow((x - mu[{i}]) / sigma[{i}], 2) / 2"
        for i in range(n_components)
    ]
    # Use the log-sum-exp trick so that the density of an extreme outlier does not underflow to zero.
    sum_exp_sql = " + ".join(
        f"exp(terms[{i}] - array_max(terms))" for i in range(n_components)
    )
    return (
        values_with_fits.withColumn("terms", array(*map(expr, log_terms)))
        .groupBy("state")
        .agg(
            expr("count(*) AS n"),
            expr(
                f"avg(array_max(terms) + ln({sum_exp_sql})) - ln(2 * pi()) / 2 AS mean_loglik"
            ),
            expr("any(x > lo AND x < hi) AS is_varied"),
        )
    )
