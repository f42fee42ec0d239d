"""Lifecycle management for groups of streaming queries."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.5


@contextmanager
def supervised() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering queries. On exit, stop them all and raise the first failure."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    finally:
        failures = [query.exception() for query in queries]
        for query in queries:
            query.stop()
    for failure in failures:
        if failure is not None:
            raise failure


def finish(*queries: StreamingQuery) -> None:
    """Wait for ``AVAILABLE_NOW`` queries. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of the given queries terminates, ignoring other queries in the session."""
    while all(query.isActive for query in queries):
        time.sleep(_POLL_SECONDS)


def wait_until_idle(queries: Sequence[StreamingQuery]) -> None:
    """Block until the running queries, given in dependency order, have processed all input."""
    for query in queries:
        # The first call can return early if a trigger polled just before its source committed.
        query.processAllAvailable()
        query.processAllAvailable()
