"""Helpers for comparing Spark results with reference SQL and inspecting query plans."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def inspected_plans(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call `inspect` with the plan of each DataFrame checkpointed, written, cached or collected, in any thread."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            inspect(executed_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "persist", "toArrow"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        yield


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    ), plan


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats
