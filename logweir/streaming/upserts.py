"""Streaming upserts into keyed tables, and incremental totals over their current rows."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.reducers import TotalsReducer
from logweir.plans.scratch import cached
from logweir.streaming.consumer import start_consumer
from logweir.streaming.views import keep_tidy
from logweir.tables.keyed import KeyedTable
from logweir.tables.table import append_to_tables
from logweir.tables.versions import TransactionId

# Compact a partition once appended states have grown its size by this fraction.
COMPACTION_GROWTH_RATIO = 0.25


def start_upserts(
    stream_df: DataFrame, target: KeyedTable, checkpoint_dir: str, follow: bool = False
) -> StreamingQuery:
    """Upsert each batch into a keyed table, leaving one row per key regardless of arrival order."""

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        target.merge(batch_df, txn_id)
        keep_tidy(target.table, target.reducer)

    return start_consumer(stream_df, process_batch, checkpoint_dir, follow)


def _compute_delta(
    after_df: DataFrame, before_df: DataFrame, reducer: TotalsReducer
) -> DataFrame:
    retractions_df = before_df.withColumns(
        {name: -F.col(name) for name in reducer.sums}
    )
    delta_df = reducer.fold(after_df.unionByName(retractions_df))
    return delta_df.filter(reduce(or_, (F.col(name) != 0 for name in reducer.sums)))


def start_live_totals(
    stream_df: DataFrame,
    states: KeyedTable,
    contribution_fn: Callable[[DataFrame], DataFrame],
    totals: KeyedTable,
    checkpoint_dir: str,
    follow: bool = False,
) -> StreamingQuery:
    """Incrementally maintain sums over a keyed table as its rows are updated or cancelled.

    `contribution_fn` maps current rows to the amounts they add to `totals`, whose reducer must
    contain only sums. Each batch looks up the states for its keys, retracts their previous
    contributions and adds the new ones. It appends to both tables and commits the totals first:
    until the states are committed, retrying the batch computes the same delta.
    """
    reducer = states.reducer

    def compute_contribution(partial_states_df: DataFrame) -> DataFrame:
        return contribution_fn(reducer.finish(reducer.fold(partial_states_df)))

    def process_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        if states.table.has_applied(txn_id):
            return
        with (
            cached(reducer.fold(reducer.lift(batch_df))) as incoming_df,
            cached(states.partial_states_of(incoming_df)) as existing_df,
        ):
            before_df = compute_contribution(existing_df)
            after_df = compute_contribution(incoming_df.unionByName(existing_df))
            delta_df = _compute_delta(after_df, before_df, totals.reducer)
            append_to_tables(
                [(totals.table, delta_df), (states.table, incoming_df)], txn_id
            )
        states.compact(COMPACTION_GROWTH_RATIO)
        keep_tidy(states.table, reducer)
        keep_tidy(totals.table, totals.reducer)

    return start_consumer(stream_df, process_batch, checkpoint_dir, follow)
