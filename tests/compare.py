"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.builders import SNAPSHOT_TABLES

TOLERANCE = 1e-9


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in (table_spec.name for table_spec in SNAPSHOT_TABLES):
        path = Path(data_dir) / f"{name}.parquet"
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_tuples(table):
    """Collect an Arrow table or DataFrame as a list of tuples. Timestamps are timezone-aware."""
    return list(
        zip(*[column.to_pylist() for column in _to_arrow(table).columns], strict=True)
    )


def collect_dicts(table):
    """Collect an Arrow table or DataFrame as a list of dicts keyed by column name."""
    return _to_arrow(table).to_pylist()


def list_data_files(folder):
    """Recursively list the Parquet files in a folder. Every write produces new file names."""
    return sorted(Path(folder.uri).rglob("*.parquet"))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames, Arrow tables or lists contain the same rows, ignoring order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} is not {expected[:20]}"
    unmatched = [
        (a, e) for a, e in zip(actual, expected, strict=True) if not _is_close(a, e)
    ]
    # Nearly equal floats can sort differently, so match the few remaining rows by linear search.
    assert len(unmatched) <= 200, f"{len(unmatched)} rows differ, first: {unmatched[0]}"
    candidates = [row for _, row in unmatched]
    for row, expected_row in unmatched:
        match_index = next(
            (i for i, candidate in enumerate(candidates) if _is_close(row, candidate)),
            None,
        )
        assert (
            match_index is not None
        ), f"unexpected row {row}, where {expected_row} was expected"
        del candidates[match_index]


def assert_matches_sql(result, connection, statement):
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    actual, expected = _to_arrow(result), connection.sql(statement).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"

    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    mismatch_mask = pa.array(
        ~np.all(list(map(_compare_columns, actual.columns, expected.columns)), axis=0)
    )
    assert_same_rows(
        *(
            _timestamps_to_numbers(table.filter(mismatch_mask))
            for table in (actual, expected)
        )
    )


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage in map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        if stage and stage.numCompletedTasks:
            stage_metrics.append(jvm_sc.statusStore().lastStageAttempt(stage.stageId))


def _compare_columns(actual, expected):
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), TOLERANCE, 0, equal_nan=True
        )
        return is_close & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    both_null = pc.and_(actual.is_null(), expected.is_null())
    return pc.coalesce(pc.equal(actual, expected), both_null).to_numpy()


def _timestamps_to_numbers(table):
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row):
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
    ]


def _is_close(actual, expected):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return actual == expected
