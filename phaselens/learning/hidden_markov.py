"""A hidden Markov model with Gaussian emissions, trained by Baum-Welch over many sequences in parallel.

Each input row is one sequence of bounded length. Tasks return sufficient statistics, which Spark
sums, so the data collected to the driver is only about the size of the model.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from phaselens.learning.convergence import warn_unconverged

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variance floor for roughly unit-scale features. Keeps a state from collapsing when a feature is constant within it.
_MIN_VARIANCE = 0.1


class HiddenMarkovModel(NamedTuple):
    """Start and transition probabilities, and each state's mean and variance per feature."""

    start: np.ndarray
    transition: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


def init_model(
    means: np.ndarray, self_transition_bias: float = 0.8
) -> HiddenMarkovModel:
    """Create a model with the given state means, unit variances and a bias towards self-transitions."""
    n_states = len(means)
    transition = (
        self_transition_bias * np.eye(n_states) + (1 - self_transition_bias) / n_states
    )
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transition, means, np.ones_like(means)
    )


def train(
    sequences: DataFrame,
    sequence_col: str,
    model: HiddenMarkovModel,
    max_iterations: int = 99,
    tolerance: float = 0.01,
) -> HiddenMarkovModel:
    """Run Baum-Welch until the log-likelihood per step improves by less than `tolerance`, and warn if it never does.

    `sequence_col` holds each sequence as an array of feature arrays.
    """
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        partition_stats = sequences.select(sequence_col).mapInArrow(
            partial(_compute_sufficient_statistics, model), "index bigint, value double"
        )
        totals = sorted(partition_stats.groupBy("index").sum("value").collect())
        if not totals:
            break
        prev_log_likelihood, (log_likelihood, model) = log_likelihood, _refit(
            model, np.array([value for _, value in totals])
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    else:
        warn_unconverged("the hidden Markov model", max_iterations)
    return model


def predict_state_probabilities(model: HiddenMarkovModel, sequence_col: str) -> Column:
    """Return the posterior probability of each state at each step, given the whole sequence."""

    def decode(sequences: pa.Array) -> pa.Array:
        posteriors = [
            _run_forward_backward(model, _to_observation_matrix(sequence))[0].tolist()
            for sequence in sequences
        ]
        return pa.array(posteriors, pa.list_(pa.list_(pa.float64())))

    return arrow_udf(decode, "array<array<double>>")(sequence_col)


def _to_observation_matrix(sequence: pa.ListScalar) -> np.ndarray:
    return sequence.values.flatten().to_numpy().reshape(len(sequence), -1)


def _run_forward_backward(
    model: HiddenMarkovModel, observations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward and return the state posteriors, expected transition counts and log-likelihood."""
    squared_z_scores = (observations[:, None, :] - model.mean) ** 2 / model.variance
    log_emission = -0.5 * (squared_z_scores + np.log(2 * np.pi * model.variance)).sum(
        axis=2
    )
    max_log_emission = log_emission.max(axis=1)
    emission = np.exp(log_emission - max_log_emission[:, None])

    forward = np.empty_like(emission)
    backward = np.ones_like(emission)
    scale = np.empty(len(observations))
    prior = model.start
    for step in range(len(observations)):
        joint = prior * emission[step]
        scale[step] = joint.sum()
        forward[step] = joint / scale[step]
        prior = forward[step] @ model.transition
    emission /= scale[:, None]
    for step in range(len(observations) - 1, 0, -1):
        backward[step - 1] = model.transition @ (emission[step] * backward[step])

    transition_counts = model.transition * (forward[:-1].T @ (emission * backward)[1:])
    return (
        forward * backward,
        transition_counts,
        (np.log(scale) + max_log_emission).sum(),
    )


def _compute_sufficient_statistics(
    model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sufficient statistics as one vector, in the order that `_refit` unpacks."""
    total = None
    for batch in batches:
        for sequence in batch.column(0):
            observations = _to_observation_matrix(sequence)
            posterior, transition_counts, log_likelihood = _run_forward_backward(
                model, observations
            )
            moments = posterior.T @ observations, posterior.T @ observations**2
            parts = (
                [log_likelihood],
                posterior[0],
                posterior.sum(axis=0),
                transition_counts,
                *moments,
            )
            stats = np.concatenate([np.ravel(part) for part in parts])
            total = stats if total is None else total + stats
    if total is not None:
        yield pa.record_batch({"index": np.arange(len(total)), "value": total})


def _refit(
    model: HiddenMarkovModel, stats: np.ndarray
) -> tuple[float, HiddenMarkovModel]:
    """Return the log-likelihood per step and the updated model. A pseudocount of one keeps unused states defined."""
    n_states = len(model.start)
    sizes = [1, n_states, n_states, model.transition.size, model.mean.size]
    (
        log_likelihood,
        start_counts,
        occupancy,
        transition_counts,
        sums,
        sums_of_squares,
    ) = np.split(stats, np.cumsum(sizes))
    transition_counts = transition_counts.reshape(model.transition.shape) + 1
    mean = (sums.reshape(model.mean.shape) + model.mean) / (occupancy[:, None] + 1)
    second_moment = (sums_of_squares.reshape(mean.shape) + model.mean**2 + 1) / (
        occupancy[:, None] + 1
    )
    variance = np.maximum(second_moment - mean**2, _MIN_VARIANCE)
    updated_model = HiddenMarkovModel(
        (start_counts + 1) / (start_counts + 1).sum(),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        mean,
        variance,
    )
    return log_likelihood[0] / occupancy.sum(), updated_model
