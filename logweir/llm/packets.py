"""Batched key lookups from corpus shards to the partitions of a hash-partitioned index.

A shard sends each partition one packet of packed arrays, and responses identify keys by their
position in the shard. Packets shrink as the partition count grows, until per-row overhead exceeds
the payload. Large shard counts are therefore routed through relays. Each relay collects the keys
from a subset of shards for a subset of partitions, repacks them by partition and routes the
responses back. With n shards, each then sends only sqrt(n) packets, and a relay holds about as many
keys as a shard. Relaying does not change the responses.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import arrays
from logweir.llm.frames import in_groups

# Column with each relayed key's target partition, relative to the packet's partition range.
_FORWARD = "onward"


def unpack_column(packets: pa.Table, column: str) -> np.ndarray:
    return arrays.as_contiguous_array(packets[column]).flatten().to_numpy()


def _unpack_payload(packets: pa.Table, order: np.ndarray) -> dict[str, np.ndarray]:
    list_columns = (
        field.name for field in packets.schema if pa.types.is_list(field.type)
    )
    return {name: unpack_column(packets, name)[order] for name in list_columns}


def _pack_by_address(
    address_column: str, addresses: np.ndarray, values: dict[str, np.ndarray]
) -> dict:
    """Pack each run of equal addresses into one row, with its values as list columns."""
    offsets = arrays.run_offsets(addresses)
    list_columns = {
        name: arrays.build_list_array(column, offsets)
        for name, column in values.items()
    }
    return {address_column: addresses[offsets[:-1]].astype(np.int32), **list_columns}


def _build_requests(
    sender: int, partitions: np.ndarray, values: dict[str, np.ndarray]
) -> pa.Table:
    packets = _pack_by_address("part", partitions, values)
    partition = packets.pop("part")
    start_offsets = packets["keys"].offsets[:-1]
    shard = np.full(len(partition), sender, np.int32)
    return pa.table(
        {"shard": shard, "part": partition, "first": start_offsets, **packets}
    )


def build_responses(
    requests: pa.Table, key_indices: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Build response packets for `key_indices`, ascending indices into all requested keys."""
    offsets = arrays.flatten_lists(requests["keys"])[1]
    packet = np.searchsorted(offsets, key_indices, side="right") - 1
    positions = (
        key_indices - offsets[packet] + requests["first"].to_numpy()[packet]
    ).astype(np.int32)
    senders = requests["shard"].to_numpy()[packet]
    return pa.table(_pack_by_address("shard", senders, {"places": positions, **values}))


@dataclass(frozen=True)
class KeyExchange:
    """Routes lookups between `count` shards and `count` partitions, `span` partitions per packet."""

    count: int
    span: int

    @classmethod
    def between(cls, num_shards: int, max_packets: int) -> "KeyExchange":
        """Create an exchange, using relays if a shard would send more than `max_packets`."""
        return cls(
            num_shards,
            1 if num_shards <= max_packets else math.ceil(math.sqrt(num_shards)),
        )

    def columns(self, values: str) -> str:
        """Return the DDL schema of `ask` output, given the DDL for `keys` and other values."""
        forward_ddl = f", {_FORWARD} array<smallint>" if self.span > 1 else ""
        return f"shard int, part int, first int, {values}{forward_ddl}"

    def ask(self, shard: int, partitions: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Pack a shard's `keys` and other values into requests. They must be in partition order."""
        if self.span == 1:
            return _build_requests(shard, partitions, values)
        partition_offsets = (partitions % self.span).astype(np.int16)
        return _build_requests(
            shard, partitions // self.span, {**values, _FORWARD: partition_offsets}
        )

    def answers(
        self, requests: DataFrame, handler: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `handler` to each partition's requests and return the responses.

        `handler` must return a `build_responses` table that matches `schema`.
        """
        if self.span == 1:
            return in_groups(requests, "part", self.count).applyInArrow(handler, schema)
        fan_out = math.ceil(self.count / self.span)
        num_relays = math.ceil(self.count / fan_out) * fan_out
        relay = F.col("shard") - F.col("shard") % fan_out + F.col("part")
        by_relay = in_groups(requests.withColumn("relay", relay), "relay", num_relays)
        forwarded = by_relay.applyInArrow(
            lambda x: self._pass_on(x), requests.drop(_FORWARD).schema
        )
        responses_df = in_groups(forwarded, "part", self.count).applyInArrow(
            handler, schema
        )
        cogrouped = by_relay.cogroup(in_groups(responses_df, "shard", num_relays))
        return cogrouped.applyInArrow(
            lambda x, responses: self._hand_back(x, responses), schema
        )

    def _by_part(self, requests: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return a relay's packets sorted by shard, and indices that sort their keys by partition.

        The result does not depend on the order in which the packets arrived.
        """
        requests = requests.sort_by("shard")
        return requests, np.argsort(unpack_column(requests, _FORWARD), kind="stable")

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        values = _unpack_payload(*self._by_part(requests))
        partitions = (
            values.pop(_FORWARD).astype(np.int64)
            + requests["part"][0].as_py() * self.span
        )
        return _build_requests(requests["relay"][0].as_py(), partitions, values)

    def _hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        requests, order = self._by_part(requests)
        key_indices = order[unpack_column(responses, "places")]
        values = _unpack_payload(
            responses.drop_columns("places"), np.argsort(key_indices)
        )
        return build_responses(requests, np.sort(key_indices), **values)
