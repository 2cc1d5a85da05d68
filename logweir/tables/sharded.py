"""A logical table that is hash-sharded across several physical tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.tables.spec import TableSpec
from logweir.tables.table import IfExists, Table
from logweir.tables.versions import TransactionId

log = logging.getLogger(__name__)


class ShardedTable:
    """Shards that share a table spec. Rows are routed by hash, so retries reach the same shard."""

    def __init__(self, shards: Sequence[Table], key: Sequence[str] = ()):
        """`key` lists the shard key columns; by default, all input columns are hashed."""
        self.shards = list(shards)
        self._key = list(key) or self.shards[0].spec.input_schema.names

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        shard_total: int,
        key: Sequence[str] = (),
        if_exists: IfExists = "fail",
    ) -> "ShardedTable":
        """Create the shards as 'shard_1', 'shard_2' and so on under `location`."""
        shards = [
            Table.create(spark, f"{location}/shard_{shard_no}", spec, if_exists)
            for shard_no in range(1, shard_total + 1)
        ]
        return cls(shards, key)

    def append(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Insert each row into its shard in a single pass. Idempotent if `txn_id` is given."""
        pending_shards = {
            index: shard
            for index, shard in enumerate(self.shards)
            if not shard.has_applied(txn_id)
        }
        if not pending_shards:
            log.warning(
                "nothing is loaded: all shards already hold %s number %d", *txn_id
            )
            return
        routed_df = df.withColumn(
            "_shard", F.pmod(F.xxhash64(*self._key), F.lit(len(self.shards)))
        )
        staging_shard = next(iter(pending_shards.values()))
        staged_groups = staging_shard.stage(
            routed_df.filter(F.col("_shard").isin(*pending_shards)), "_shard"
        )
        for index, shard in pending_shards.items():
            shard_groups = [
                group for group in staged_groups if group.insert_no == index
            ]
            shard.commit(
                (
                    shard_groups
                    if shard is staging_shard
                    else shard.take_over(staging_shard, shard_groups)
                ),
                ticket=txn_id,
            )

    def read(self) -> DataFrame:
        """Union all shards, reading each once and adding the source shard as `shard_no`."""
        shard_dfs = [
            shard.read().withColumn("shard_no", F.lit(shard_no))
            for shard_no, shard in enumerate(self.shards, start=1)
        ]
        return reduce(DataFrame.unionByName, shard_dfs)
