"""Verified, compressed backups of individual partitions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from logweir.tables.spec import WriteDistribution
from logweir.tables.table import Table


class BackupMismatch(RuntimeError):
    """Raised when a backup's rows do not match the source."""


def _to_hashable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a hashable form, since Spark's hash functions reject maps and skip nulls."""
    match data_type:
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            return _to_hashable(F.map_entries(value), ArrayType(entry_type))
        case ArrayType(elementType=element_type):
            content = F.transform(value, lambda item: _to_hashable(item, element_type))
        case StructType():
            content = F.struct(
                *(
                    _to_hashable(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        case _:
            content = value
    return F.struct(value.isNull(), content)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same row count and sum of row hashes.

    This compares them as multisets across all columns, without shuffling any rows.
    """
    row_hash = F.xxhash64(
        *(_to_hashable(F.col(field.name), field.dataType) for field in left.schema)
    )
    hashed_dfs = [
        df.select(
            F.lit(weight).alias("weight"), row_hash.cast("decimal(20,0)").alias("hash")
        )
        for df, weight in ((left, 1), (right, -1))
    ]
    diff_df = (
        hashed_dfs[0]
        .union(hashed_dfs[1])
        .agg(F.sum("weight"), F.sum(F.col("weight") * F.col("hash")))
    )
    return not any(diff_df.first())


def back_up_partition(table: Table, partition: str, destination: str) -> Table:
    """Copy one partition, with all its columns, to a separate table.

    The backup is committed only after it is read back and verified against the source. A non-empty
    destination is rejected; an empty one left by an interrupted run is reused.
    """
    source_df = table.read(folders=table.partition_folders([partition]))
    spec = replace(
        table.spec,
        partition_by=None,
        derived={},
        spread=WriteDistribution.AS_IS,
        codec="zstd",
    )
    backup = Table.create(table.spark, destination, spec, if_exists="keep")
    if backup.folders or backup.spec != spec:
        raise FileExistsError(f"there already is a table at {destination}")
    staged = backup.stage(source_df)
    if not same_rows(source_df, backup.read(folders=staged)):
        raise BackupMismatch(
            f"the copy of partition {partition} differs from the table"
        )
    backup.commit(add=staged)
    return backup


def restore_partition(table: Table, backup: Table) -> None:
    """Overwrite the original partition with the rows from its backup."""
    staged = table.stage(backup.read())
    replaced = table.partition_folders(folder.partition for folder in staged)
    table.commit(add=staged, drop=replaced)
