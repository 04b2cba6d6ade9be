"""The shared folder named by `spark.checkpoint.dir`, which holds checkpoints and the output of one-off runs."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources import files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickerlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return files.join(get_shared_dir(spark), "tickerlake", uuid.uuid4().hex)


def is_scratch_path(path: str) -> bool:
    """Return whether `path` is in a directory from `new_scratch_path`, and so not part of a persistent lake."""
    return re.search(r"/tickerlake/[0-9a-f]{32}(/|$)", path) is not None


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory to truncate its lineage and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
