import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm.packets import KeyExchange, build_responses, unpack_column
from tests.support import assert_rows_equal


@pytest.mark.parametrize("max_packets", [3, 11])
def test_routes_responses_from_owning_partition_to_requesting_shard_and_position(
    spark, max_packets
):
    exchange = KeyExchange.between(11, max_packets)
    rng = np.random.default_rng(1)
    packets, expected = [], []
    for shard in range(11):
        keys = np.array(
            sorted(rng.integers(0, 500, 6 * shard), key=lambda key: key % 11), np.int64
        )
        packets.append(exchange.ask(shard, keys % 11, keys=keys))
        expected += [
            (shard, i, key, key % 11)
            for i, key in enumerate(keys.tolist())
            if key % 7 == 0
        ]

    def respond_with_multiples_of_seven(requests: pa.Table) -> pa.Table:
        keys = unpack_column(requests, "keys")
        match_indices = np.flatnonzero(keys % 7 == 0)
        partition_ids = np.full(len(match_indices), requests["part"][0].as_py())
        return build_responses(
            requests, match_indices, found=keys[match_indices], origin=partition_ids
        )

    requests_df = spark.createDataFrame(pa.concat_tables(packets)).repartition(5)
    schema = "shard int, places array<int>, found array<bigint>, origin array<bigint>"
    responses_df = exchange.answers(
        requests_df, respond_with_multiples_of_seven, schema
    )
    exploded_cols = F.inline(F.arrays_zip("places", "found", "origin"))
    assert_rows_equal(responses_df.select("shard", exploded_cols), expected)


def test_packets_stay_large_with_millions_of_shards():
    num_shards = 12_000_000
    partition_ids = np.sort(np.random.default_rng(2).integers(0, num_shards, 1_000_000))
    packets = KeyExchange.between(num_shards, 2**15).ask(
        0, partition_ids, keys=partition_ids
    )
    assert len(partition_ids) / len(packets) > 250
