"""File access for executor tasks, which have no SparkSession and use PyArrow file systems instead."""

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local or qualified Hadoop path to a PyArrow file system and a path within it."""
    if ":/" not in path:
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://"), safe=":/@"))
