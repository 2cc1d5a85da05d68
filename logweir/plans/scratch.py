"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.plans.settings import session_setting
from logweir.storage import ManagedFolders, Storage, escape_glob


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    storage = Storage(spark)
    folders = ManagedFolders(storage)
    folder = folders.new(_shared_root(spark), f"logweir-{label}-")
    storage.make_folder(folder)
    folders.remove(folder, at_exit=True)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so Spark
    broadcasts the result exactly when it is under the session's broadcast threshold.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across jobs. Lost blocks are recomputed from the lineage."""
    # Let AQE coalesce partitions, or a small cached batch would keep all shuffle partitions.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_setting(rows.sparkSession, conf_key, "true"):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
