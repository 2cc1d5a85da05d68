"""Conditional updates and deletes of stored rows.

Mutations are queued and applied later. Each one records the table's folders at submission time,
so rows inserted afterward are not affected.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.tables.spec import TableSpec
from logweir.tables.table import MUTATIONS, Table
from logweir.tables.versions import TransactionId


def _matches(mutation: dict) -> Column:
    return F.expr(mutation["condition"]).eqNullSafe(True)


def _apply_mutation(spec: TableSpec, rows: DataFrame, mutation: dict) -> DataFrame:
    if not mutation["assignments"]:
        return rows.filter(~_matches(mutation))
    updates = {
        name: F.when(
            _matches(mutation), F.expr(value).cast(spec.types[name])
        ).otherwise(rows[name])
        for name, value in mutation["assignments"].items()
    }
    return spec.conform(rows.withColumns(updates))


def submit_mutation(
    table: Table, condition: str, assignments: Sequence[str] = (), delete: bool = False
) -> None:
    """Queue an update or delete of the existing rows that match a SQL condition.

    Assignments have the form 'column = expression' and are evaluated against the pre-update row.
    """
    if bool(assignments) == delete:
        raise ValueError("give either assignments or a delete")
    updates = {
        name.strip(): value
        for name, _, value in (x.partition("=") for x in assignments)
    }
    if invalid_cols := updates.keys() - set(table.spec.input_schema.names):
        raise ValueError(f"{', '.join(sorted(invalid_cols))} cannot be assigned to")
    action = "DELETE" if delete else f"UPDATE {', '.join(assignments)}"
    mutation = {
        "command": f"{action} WHERE {condition}",
        "create_time": datetime.now(UTC).isoformat(),
        "condition": condition,
        "assignments": updates,
        "folders": [folder.path for folder in table.folders],
    }
    # Fail fast on invalid SQL, before it can block the queue.
    _apply_mutation(table.spec, table.read(folders=[]), mutation)
    table.mutations.add(mutation)


def apply_mutations(table: Table) -> None:
    """Carry out the pending mutations in order, in one switch. Only folders with a match change."""
    last_applied = table.last_applied(MUTATIONS)
    latest = table.mutations.count()
    if not (
        pending := [
            table.mutations.read(n) for n in range(last_applied + 1, latest + 1)
        ]
    ):
        return
    remaining = set(table.folders)
    staged = []
    replaced = []
    for i, mutation in enumerate(pending):
        # Folders first seen in this mutation's snapshot need it and all later mutations applied.
        snapshot_paths, to_apply = set(mutation["folders"]), pending[i:]
        folders = [folder for folder in remaining if folder.path in snapshot_paths]
        remaining.difference_update(folders)
        affected = folders and table.folders_with(
            reduce(or_, map(_matches, to_apply)), folders
        )
        staged += table.stage_rewrite(
            affected, partial(reduce, partial(_apply_mutation, table.spec), to_apply)
        )
        replaced += affected
    table.commit(staged, replaced, TransactionId(MUTATIONS, latest))


def list_mutations(table: Table) -> DataFrame:
    """List every submitted mutation with its command, creation time and completion status."""
    last_applied = table.last_applied(MUTATIONS)
    rows = []
    for mutation_no in range(1, table.mutations.count() + 1):
        mutation = table.mutations.read(mutation_no)
        create_time = datetime.fromisoformat(mutation["create_time"])
        rows.append(
            (mutation_no, mutation["command"], create_time, mutation_no <= last_applied)
        )
    schema = "mutation_no int, command string, create_time timestamp, is_done boolean"
    return table.spark.createDataFrame(rows, schema)
