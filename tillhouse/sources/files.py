"""File utilities for operations Spark has no API for, on any Hadoop-compatible file system."""

import re
from urllib.parse import unquote, unquote_plus
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, url_encode

# Partition column for writes partitioned by label. Values are prefixed with "x", because Spark
# would otherwise store an empty label as null.
LABEL_COLUMN = "split_label"
_LABEL_FOLDER_PREFIX = f"{LABEL_COLUMN}=x"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark treats a file with this name as hidden and skips it."""
    return name.startswith(("_", "."))


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in `folder`, including hidden ones only if `hidden` is set."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not is_hidden(name))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in `path`, counted from the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host Spark would resolve it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to `path`, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create the file `name` atomically, so readers never see a partial write."""
    temp_path = f"{folder}/_{uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    move(spark, temp_path, f"{folder}/{name}")


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def encode_label(label: Column) -> Column:
    """Encode an arbitrary `label` as a `LABEL_COLUMN` value that is safe to use in a folder name."""
    return concat(lit("x"), url_encode(label.cast("string")))


def decode_label(name: str) -> str:
    """Decode the label from a partition folder name. Other names are returned unchanged."""
    if not name.startswith(_LABEL_FOLDER_PREFIX):
        return name
    return unquote_plus(unquote(name.removeprefix(_LABEL_FOLDER_PREFIX)))


class TemporaryFolder:
    """A temporary folder under `parent`, deleted on context exit or, failing that, at application shutdown."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
