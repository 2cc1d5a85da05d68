"""Table definitions: schema, constraints and physical file layout."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@cache
def parse_columns(ddl: str) -> StructType:
    """Parse a schema from Spark DDL such as 'id bigint NOT NULL, name string'."""
    return StructType.fromDDL(ddl)


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_struct = F.lit(None).cast(parse_columns(ddl).toNullable()).alias("blank")
    return spark.range(0).select(null_struct).select("blank.*").filter(F.lit(False))


class WriteDistribution(StrEnum):
    """How the rows of a write are distributed across files. Every file is sorted."""

    AS_IS = "as_is"
    """No shuffle: each task sorts its own rows. Suits input that spans few partitions."""

    BY_SIZE = "by_size"
    """Few, evenly sized files. Small inputs are coalesced and skewed partitions are split."""

    BY_KEY_RANGE = "by_key_range"
    """Each file covers its own range of the sort key, so a lookup reads few files."""

    FOLDER_PER_RANGE = "folder_per_range"
    """By key range, with one directory per file so that each can be replaced independently."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. It is persisted with the table, so expressions are SQL strings.

    Attributes:
        columns: the schema in Spark DDL, including derived columns.
        order_by: the sort key of the files. It need not be unique.
        partition_by: the partition column, with one directory per value.
        derived: generated columns, computed from the other columns on write.
        aliases: virtual columns, computed on read when requested and never stored.
        checks: per-column check constraints, evaluated after casting.
        spread: the write distribution for inserts. Defaults to BY_KEY_RANGE for partitioned
            tables and AS_IS otherwise.
        codec: the Parquet compression codec.
    """

    columns: str
    order_by: tuple[str, ...] = ()
    partition_by: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    spread: WriteDistribution | None = None
    codec: str = "zstd"

    @property
    def schema(self) -> StructType:
        return parse_columns(self.columns)

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column names to DDL types."""
        return {column.name: column.dataType.simpleString() for column in self.schema}

    @property
    def input_schema(self) -> StructType:
        """The schema that writers must supply, which excludes derived columns."""
        return StructType(
            [column for column in self.schema if column.name not in self.derived]
        )

    def validate(self) -> None:
        """Raise ValueError if the spec references an undeclared column."""
        referenced_columns = {
            *self.order_by,
            *self.derived,
            *self.checks,
            self.partition_by,
        } - {None}
        if unknown_columns := referenced_columns - set(self.schema.names):
            raise ValueError(
                f"the table has no column named {', '.join(sorted(unknown_columns))}"
            )

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Conform rows to the table schema by column name. A constraint violation fails the job."""
        types = self.types
        input_columns = self.input_schema.names
        typed_df = df.selectExpr(
            *(f"CAST(`{name}` AS {types[name]})" for name in input_columns), *keep
        )
        conformed_df = typed_df.selectExpr(
            *(
                f"CAST({self.derived.get(name, f'`{name}`')} AS {data_type}) AS `{name}`"
                for name, data_type in types.items()
            ),
            *keep,
        )
        not_null_checks = [
            f"`{column.name}` IS NOT NULL"
            for column in self.schema
            if not column.nullable
        ]
        for condition in (*not_null_checks, *self.checks.values()):
            is_valid = F.expr(f"({condition}) IS NOT FALSE")
            conformed_df = conformed_df.filter(
                F.assert_true(is_valid, f"a row breaks {condition}").isNull()
            )
        return conformed_df

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "TableSpec":
        distribution = data["spread"] and WriteDistribution(data["spread"])
        return cls(
            **{**data, "order_by": tuple(data["order_by"]), "spread": distribution}
        )
