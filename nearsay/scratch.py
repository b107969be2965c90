"""Write intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from nearsay.sources.folders import Folder
from nearsay.sources.sinks import write_result


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nearsay-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"{name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet so readers of wide rows benefit from column pruning."""
    return write_result(
        frame, f"{create_scratch_dir(frame.sparkSession, 'stored')}/rows"
    )
