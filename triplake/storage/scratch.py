"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from triplake.session import is_single_process, scoped_settings, wide_row_settings
from triplake.storage.files import TempPath

# Shuffle files are no longer needed once the result has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
    return sc.getCheckpointDir()


class ScratchDirectory(TempPath):
    """A temporary directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, shared_folder(spark), "triplake")

    def keep(self, df: DataFrame, wide: bool = False) -> DataFrame:
        """Materialize ``df`` as Parquet in this directory and read it back.

        The result is computed once, has a known size and carries no lineage. Set ``wide`` when
        the query parses or casts full trip records.
        """
        spark = df.sparkSession
        path = TempPath(spark, self.path, "rows").path
        with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF), (
            wide_row_settings(spark) if wide else nullcontext()
        ):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with :meth:`ScratchDirectory.keep`.

    The files are not cleaned up, because the returned DataFrame still depends on them.
    """
    return ScratchDirectory(df.sparkSession).keep(df)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike :func:`materialize`, this preserves partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
