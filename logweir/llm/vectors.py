"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return False if the vector is null or has a null, infinite or NaN component."""
    # Spark orders NaN above infinity.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to a long as `floor(scale * x)`. Non-finite vectors become null."""
    components = vector.cast("array<double>")
    return F.when(
        is_finite(components), F.transform(components, lambda x: F.floor(scale * x))
    )
