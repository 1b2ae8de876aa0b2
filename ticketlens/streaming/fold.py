"""A caller-supplied stateful fold per key over a stream.

``fold_stream`` wraps ``applyInPandasWithState``: Spark groups each
micro-batch by key and part, hands the fold the previous state and the
new rows in Arrow-sized chunks, and checkpoints the returned state, so state
survives batches, restarts and lost executors.  The rows of a key are dealt
to several parts with a state each, so a key with very many rows is folded by
many tasks; ``merged_states`` puts the few states of each key together.  The fold
must give the same result for any order and division of its input (a mergeable
summary).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType


def fold_stream(sdf: DataFrame, keys: list[str], step: Callable[[tuple, pd.DataFrame], tuple],
                start: tuple, state_schema: StructType) -> DataFrame:
    """Fold the rows of each value of ``keys`` into a state tuple; emit keys and state once per batch.

    ``step(state, chunk)`` returns the new state after ``chunk``.
    """
    output = StructType([*sdf.select(*keys).schema.fields, *state_schema.fields])

    def apply(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState):
        current = tuple(state.get) if state.exists else tuple(start)
        for chunk in chunks:
            if len(chunk):
                current = tuple(step(current, chunk))
        state.update(current)
        yield pd.DataFrame([[*key, *current]], columns=output.fieldNames())

    return sdf.groupBy(*keys).applyInPandasWithState(
        apply, output, state_schema, "update", GroupStateTimeout.NoTimeout)


def merged_states(states: DataFrame, keys: list[str], merge: Callable[[tuple, tuple], tuple], state_schema: StructType,
                  output_schema: StructType, emit: Callable[[tuple, tuple], dict]) -> DataFrame:
    """One row for each key from the states of its parts.

    ``emit(key, state)`` gives the row as a dict of ``output_schema``'s columns.
    """
    fields, names = state_schema.fieldNames(), output_schema.fieldNames()

    def apply(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        row = emit(key, reduce(merge, parts[fields].itertuples(index=False, name=None)))
        return pd.DataFrame([[row[n] for n in names]], columns=names)

    return states.groupBy(*keys).applyInPandas(apply, output_schema)


def merge_moments(a: tuple, b: tuple) -> tuple:
    """(n, mean, m2) of two sets of values together, by Chan's rule."""
    n = a[0] + b[0]
    if not n:
        return a
    delta = b[1] - a[1]
    return (n, a[1] + delta * b[0] / n, a[2] + b[2] + delta * delta * a[0] * b[0] / n)


def moments_step(value: str):
    """A fold step keeping (n, mean, m2) of the non-null values of ``value``."""

    def step(state: tuple, chunk: pd.DataFrame) -> tuple:
        v = chunk[value].dropna().astype("float64")
        if v.empty:
            return state
        mean = float(v.mean())
        return merge_moments(state, (len(v), mean, float(((v - mean) ** 2).sum())))

    return step
