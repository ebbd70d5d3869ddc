"""Scratch space on storage shared by all executors, so that data survives executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from metaferry.sources.filesystem import StoragePath, escape_glob

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metaferry-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/metaferry/{purpose}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or else a new folder, so the job starts with no prior state."""
    folder = (
        output_dir.rstrip("/") if output_dir else new_scratch_folder(spark, "output")
    )
    log.info("Output folder: %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table that lasts until the application exits, and read it back.

    This truncates lineage like a checkpoint. Unlike a checkpoint, it also allows column pruning and
    gives the optimizer the actual data size, since estimates become unreliable after a few joins.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    # Dictionary encoding can shrink millions of repetitive rows below the broadcast threshold.
    df.write.option("parquet.enable.dictionary", False).parquet(folder)
    StoragePath(spark, folder).delete_on_exit()
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
