"""Hadoop FileSystem helpers for paths and small marker files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATUS_FILE = "_STATUS"
_COMPLETE = "complete"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _get_file_status(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file or folder at {path}.")
    return fs.getFileStatus(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a directory."""
    return _get_file_status(spark, path).isDirectory()


def folder_prefix(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` (or its parent, for a file) with a trailing slash."""
    status = _get_file_status(spark, path)
    directory = (
        status.getPath() if status.isDirectory() else status.getPath().getParent()
    )
    return directory.toString().rstrip("/") + "/"


def get_file_name_and_size(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the name and size in bytes of the file at ``path``."""
    status = _get_file_status(spark, path)
    return status.getPath().getName(), status.getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Mark ``output_dir`` as incomplete while its tables are overwritten one by one.

    The overwrite is not atomic: a job that fails midway leaves output from two runs. Use
    :func:`is_complete` to detect this.
    """
    write_text(spark, f"{output_dir}/{_STATUS_FILE}", "being written")
    yield
    write_text(spark, f"{output_dir}/{_STATUS_FILE}", _COMPLETE)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Check whether the last job that wrote to ``output_dir`` completed."""
    return read_text(spark, f"{output_dir}/{_STATUS_FILE}") == _COMPLETE
