"""File and folder helpers for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch a single `{path,path}` string, since thousands of Py4J calls would take longer than a micro-batch.
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )[1:-1]
    return (
        f",{listing}".split(f",{children[0].getParent().toString()}/")[1:]
        if listing
        else []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def register_owned_folder(path: str) -> None:
    """Register a folder that this process has just created and named, allowing it to be deleted later."""
    _owned_folders.add(path)


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder registered with `register_owned_folder`. Unregistered paths are ignored."""
    if path in _owned_folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    raise_if_exists(spark, target)
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def staging_path(folder: str) -> str:
    """Return a unique path inside `folder` that Spark's readers skip because of its leading underscore."""
    return posixpath.join(folder, f"_staging-{uuid.uuid4().hex}")


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and rename it to `path` when the block succeeds.

    Raises `FileExistsError` before any work is done if `path` exists. Readers never see partial
    output, and a failed job can safely be rerun.
    """
    raise_if_exists(spark, path)
    staging_dir = staging_path(posixpath.dirname(path.rstrip("/")))
    yield staging_dir
    move(spark, staging_dir, path)
