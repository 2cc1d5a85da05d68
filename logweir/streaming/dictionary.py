"""Stream enrichment from a periodically refreshed lookup table."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from logweir.operators.joins import lookup


class RefreshingDictionary:
    """A cached lookup table that is reloaded after its TTL expires.

    It remains a distributed DataFrame, so tables that are too large to broadcast are supported.
    """

    def __init__(
        self,
        loader: Callable[[], DataFrame],
        key: str,
        defaults: Mapping[str, object],
        ttl_seconds: float,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._load = loader
        self._key = key
        self._defaults = defaults
        self._lifetime_seconds = ttl_seconds
        self._clock = clock
        self._entries: DataFrame | None = None
        self._expires_at = float("-inf")

    @property
    def seconds_left(self) -> float:
        """Seconds until the cached entries expire."""
        return max(0.0, self._expires_at - self._clock())

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add `is_known` and the lookup attributes, using the defaults for unmatched keys."""
        if self._entries is None or not self.seconds_left:
            self.release()
            self._entries = self._load().select(self._key, *self._defaults).persist()
            self._expires_at = self._clock() + self._lifetime_seconds
        return lookup(df, self._entries, self._key, self._defaults)

    def release(self) -> None:
        """Unpersist the cached entries. They are reloaded on next use."""
        if self._entries is not None:
            self._entries.unpersist()
            self._entries = None
