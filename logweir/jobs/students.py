"""Copy a relational students table into an analytics table partitioned by day."""

import json

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.utc import SECOND, floor_timestamp, utc_date_sql
from logweir.operators.binding import unsigned_check_sql
from logweir.sources import schemas
from logweir.sources.relational import DEFAULT_CONNECTIONS, read_snapshot
from logweir.storage import Storage
from logweir.tables.loading import REJECTED_ROWS, insert_by_position
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId

STUDENTS = TableSpec(
    """student_id bigint NOT NULL, full_name string NOT NULL, age bigint NOT NULL,
    created_at timestamp NOT NULL, updated_at timestamp NOT NULL, created_date date""",
    order_by=("student_id", "full_name"),
    partition_by="created_date",
    derived={"created_date": utc_date_sql("created_at")},
    checks={"age": unsigned_check_sql("age", 32)},
)


def _truncate_to_seconds(df: DataFrame) -> DataFrame:
    timestamp_columns = (
        name for name, data_type in df.dtypes if data_type == "timestamp"
    )
    return df.withColumns(
        {name: floor_timestamp(name, SECOND) for name in timestamp_columns}
    )


def copy_students(
    spark: SparkSession,
    source: str,
    target: str,
    source_table: str = "students",
    split_on: str = "student_id",
    connections: int = DEFAULT_CONNECTIONS,
    properties_file: str | None = None,
) -> Table:
    """Copy a table from a JDBC URL or a Parquet export to the 'students' table under `target`.

    Columns are matched by position, and rows that fail validation go to 'rejects'. A target holds
    one snapshot: rerunning the job only completes an interrupted copy. Credentials and other
    connection properties can be supplied as a JSON object in `properties_file`.
    """
    properties = properties_file and json.loads(
        Storage(spark).read_text(properties_file)
    )
    snapshot = read_snapshot(
        spark, source, source_table, split_on, schemas.STUDENTS, connections, properties
    )
    students = Table.create(spark, f"{target}/students", STUDENTS, if_exists="keep")
    rejects = Table.create(spark, f"{target}/rejects", REJECTED_ROWS, if_exists="keep")
    insert_by_position(
        students, _truncate_to_seconds(snapshot), rejects, TransactionId("snapshot", 1)
    )
    return students
