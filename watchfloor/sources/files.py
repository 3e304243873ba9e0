"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Writer options for the _SUCCESS file that marks a committed version; some clusters disable it.
COMMIT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_NAME = re.compile(r"v(\d+)")

# Paths that this process created and may later replace. No other paths are ever deleted.
_own_paths: set[str] = set()


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is unambiguous across nodes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_bytes(rows: DataFrame, max_files: int) -> int | None:
    """Return the total input file size, or None if there are no files or more than `max_files`."""
    # The public `inputFiles` would first copy every path of a huge table into Python.
    uris = rows._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return None
    return sum(total_bytes(rows.sparkSession, unquote(uri)) for uri in uris)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that doesn't exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def register_owned_paths(paths: Iterable[str]) -> None:
    """Register files or folders that this process just created and that did not exist before."""
    _own_paths.update(paths)


def remove_owned_paths(spark: SparkSession, unwanted: set[str]) -> None:
    """Delete the paths in `unwanted` that this process owns, leaving all others untouched."""
    for path in _own_paths & unwanted:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _own_paths.discard(path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, such as a manifest. Return None if the file doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write or replace a small JSON document, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        _replace_from_temp_file(spark, temp_path.toString(), path)


def _replace_from_temp_file(spark: SparkSession, draft_path: str, path: str) -> None:
    """Rename over an existing file using FileContext, as HDFS and object stores require."""
    (fs, temp_path), (_, hadoop_path) = _resolve_hadoop_path(
        spark, draft_path
    ), _resolve_hadoop_path(spark, path)
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _hadoop_class(spark, "FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
    )


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        int(match[1]) for match in map(_VERSION_NAME.fullmatch, names) if match
    )


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version path under `folder`: v000001, then v000002, and so on."""
    return _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all committed versions, oldest first."""
    paths = (
        _version_path(folder, version)
        for version in _list_version_numbers(spark, folder)
    )
    return [path for path in paths if exists(spark, f"{path}/_SUCCESS")]


def is_latest_version(spark: SparkSession, path: str) -> bool:
    """Return whether a version is committed and has no successor, without a directory listing."""
    folder, _, version = path.rpartition("/v")
    next_path = _version_path(folder, int(version) + 1)
    return not exists(spark, next_path) and exists(spark, f"{path}/_SUCCESS")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none."""
    paths = (
        _version_path(folder, version)
        for version in _list_version_numbers(spark, folder)[::-1]
    )
    return next((path for path in paths if exists(spark, f"{path}/_SUCCESS")), None)
