"""Iteration helpers that checkpoint DataFrames to truncate lineage and tolerate executor loss."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
)


def iterate_n_times(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Apply ``step`` a fixed number of times.

    The steps between two checkpoints run as one query, so a table that they all join is shuffled or
    broadcast only once. A step should read the state only once, or the query plan doubles in size
    with each iteration.
    """
    for n_completed in range(0, n_iterations, checkpoint_interval):
        next_state = state
        for _ in range(min(checkpoint_interval, n_iterations - n_completed)):
            next_state = step(next_state)
        previous_state = state
        state = materialize(next_state)
        if n_completed:
            release_materialized(previous_state)
    return state


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    max_iterations: int | None = None,
) -> DataFrame:
    """Apply ``step(state, step_no)`` until no row is ``active`` or ``max_iterations`` is reached.

    ``step_no`` starts at 1.
    """
    for step_no in count(1):
        previous_state = state
        state, n_active = materialize_measured(step(state, step_no), "count_if(active)")
        if step_no > 1:
            release_materialized(previous_state)
        if not n_active or step_no == max_iterations:
            return state.drop("active")
