"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import json
import uuid
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    fs, hadoop_path = locate(spark, unquote(uri))
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(fs.getConf())
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"Can't create the folder {path}")


def numbered_entries(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the numbers from entries named ``<label>=<number>`` in ``folder``, in ascending order."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    split_names = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        int(number)
        for key, _, number in split_names
        if key == label and number.isdigit()
    )


def list_subfolders(spark: SparkSession, root: str, folder: str) -> list[str]:
    """List the partition folders in ``folder``. All paths are relative to ``root``."""
    fs, hadoop_path = locate(spark, f"{root}/{folder}")
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(f"{folder}/{name}" for name in names if "=" in name)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = locate(spark, path)
    _, temp_path = locate(spark, f"{folder}/_{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Can't create {name} in {folder}")
