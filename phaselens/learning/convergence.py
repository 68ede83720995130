"""Warnings for models that reach the iteration limit before converging."""

import warnings


class ConvergenceWarning(UserWarning):
    """The fit did not converge. The model is usable, but more iterations would have changed it."""


def warn_unconverged(model_name: str, iterations: int) -> None:
    """Issue a `ConvergenceWarning`, which a warnings filter can turn into an error."""
    warnings.warn(
        f"{model_name} has not converged after {iterations} iterations",
        ConvergenceWarning,
        stacklevel=3,
    )
