"""Incremental materialized views that transform new rows and append the result to a table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.maintenance.compaction import compact_recent
from logweir.operators.reducers import Reducer
from logweir.plans.scratch import cached
from logweir.streaming.consumer import DEFAULT_TRIGGER_SECONDS, start_consumer
from logweir.tables.table import Table, append_to_tables
from logweir.tables.versions import TransactionId

# A stream compacts a partition once it contains this many similarly sized file groups.
COMPACT_AFTER_INSERTS = 32

# Retention period for replaced file groups, so that in-flight reads can finish.
READER_GRACE_SECONDS = 6 * 3600


@dataclass(frozen=True)
class View:
    """A transformation of new rows, written to a target table with columns matched by name.

    Attributes:
        target: the table that receives the output rows.
        select: the transformation; None passes the new rows through unchanged.
        reducer: if set, reduces the output to one partial state per key. There is no
            watermark, so a late row simply adds another partial state for its key.
        feeds: downstream views that take this view's output as their input.
        forward: an external sink, such as a topic, that also receives the rows at least once.
    """

    target: Table
    select: Callable[[DataFrame], DataFrame] | None = None
    reducer: Reducer | None = None
    feeds: Sequence["View"] = ()
    forward: Callable[[DataFrame], None] | None = None

    def apply(self, rows: DataFrame) -> DataFrame:
        """Compute the view's output for a batch of new rows."""
        selected_df = self.select(rows) if self.select else rows
        return (
            self.reducer.fold(self.reducer.lift(selected_df))
            if self.reducer
            else selected_df
        )


def _iter_view_outputs(
    rows: DataFrame, views: Sequence[View], cache_stack: ExitStack
) -> Iterator[tuple[View, DataFrame]]:
    for view in views:
        output_df = view.apply(rows)
        if view.feeds or view.forward:
            output_df = cache_stack.enter_context(cached(output_df))
        yield view, output_df
        yield from _iter_view_outputs(output_df, view.feeds, cache_stack)


def keep_tidy(table: Table, reducer: Reducer | None = None) -> None:
    """Compact and purge a table between batches so that small files do not accumulate."""
    compact_recent(table, COMPACT_AFTER_INSERTS, reducer)
    table.purge(READER_GRACE_SECONDS)


def update_views(
    rows: DataFrame, views: Sequence[View], ticket: TransactionId | None = None
) -> None:
    """Apply a batch to the views and their downstream views, computing the input only once."""
    with ExitStack() as cache_stack:
        if len(views) > 1:
            rows = cache_stack.enter_context(cached(rows))
        outputs = list(_iter_view_outputs(rows, views, cache_stack))
        for view, output_df in outputs:
            if view.forward and not view.target.has_applied(ticket):
                view.forward(output_df)
        append_to_tables(
            [(view.target, output_df) for view, output_df in outputs], ticket
        )
    for view, _ in outputs:
        keep_tidy(view.target, view.reducer)


def start_views(
    stream_df: DataFrame,
    views: Sequence[View],
    progress: str,
    follow: bool = False,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start a query that updates the views from a stream. The source rows are not stored."""

    def process_batch(batch_df: DataFrame, ticket: TransactionId) -> None:
        update_views(batch_df, views, ticket)

    return start_consumer(stream_df, process_batch, progress, follow, trigger_seconds)
