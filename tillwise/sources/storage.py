"""Utilities for Hadoop-compatible file systems and the shared scratch folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.session import is_local

_scratch_name = ContextVar("scratch_name", default=f"tillwise-{uuid.uuid4().hex}")


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and host, so it resolves to the same location on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a folder with a ``_SUCCESS`` marker."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path) or exists(spark, join_path(path, "_SUCCESS"))


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker for ``is_complete``, even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_data_size(spark: SparkSession, path: str) -> list[int]:
    """Return the file count and total bytes at or under a path, or zeros if it doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return [0, 0]
    summary = file_system.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file to a temporary path, then rename it so readers never see a partial write."""
    temp_path = f"{path}.unfinished"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint folder, which is accessible to all executors."""
    return join_path(_get_checkpoint_root(spark), _scratch_name.get(), uuid.uuid4().hex)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or new_scratch_folder(spark)


def remove_scratch_folders(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames backed by them become unusable."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, join_path(_get_checkpoint_root(spark), _scratch_name.get())
    )
    file_system.delete(hadoop_path, True)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use an isolated scratch folder within the context and delete it on exit."""
    token = _scratch_name.set(f"tillwise-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        remove_scratch_folders(spark)
        _scratch_name.reset(token)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back in ``target_session`` (by default, its own session).

    The result is computed once, survives executor loss and has its lineage truncated. Its size is also known,
    which lets downstream joins decide whether to broadcast it.
    """
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
