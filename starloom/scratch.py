"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset.

    That one gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise StarloomError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="starloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, computing them once and truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to ``rows``; the next action computes them without an extra scan."""
    observation = Observation()
    aggregates = [F.expr(sql).alias(name) for name, sql in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    rows, observation = observe_metrics(rows, count="count(*)")
    return checkpoint(rows), observation.get["count"]


class Scratch:
    """Context manager for temporary Parquet copies of intermediate results, valid until the block exits.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives the optimizer accurate size statistics.
    Each instance gets a unique folder, and only that folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, "scratch"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.file_system.delete(self._folder.location, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the copy."""
        path = self.new_path()
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)
