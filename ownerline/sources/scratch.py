"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss, allows column pruning, and gives the
optimizer accurate size statistics for planning the next step.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ownerline.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_ID = uuid.uuid4().hex[:8]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ownerline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    app_dir = f"{get_shared_folder(spark)}/ownerline-{spark.sparkContext.applicationId}-{_PROCESS_ID}"
    fs, hadoop_path = storage.resolve_hadoop_path(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


class MaterializedTable:
    """A DataFrame computed once and written to a new scratch folder, which is kept until the application exits.

    ``frame`` reads the data back, ``rows`` is the row count, and ``measured`` holds the value of each named SQL
    aggregate. The metrics are observed during the write, so they need no extra scan.
    """

    def __init__(self, frame: DataFrame, rows_per_file: int = 0, **aggregates: str):
        spark = frame.sparkSession
        path = new_scratch_path(spark, "table")
        observation = Observation()
        metrics = [
            F.expr(f"{expr} AS {name}")
            for name, expr in {"rows": "count(*)", **aggregates}.items()
        ]
        frame.observe(observation, *metrics).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        self._file_system, self._folder = storage.resolve_hadoop_path(spark, path)
        self.measured = observation.get
        self.rows = self.measured.pop("rows")
        self.frame = spark.read.schema(frame.schema).parquet(path)

    def discard(self) -> None:
        """Delete this table's scratch folder immediately. ``frame`` must not be read afterwards."""
        self._file_system.delete(self._folder, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage so that downstream steps can reuse it."""
    return MaterializedTable(frame).frame
