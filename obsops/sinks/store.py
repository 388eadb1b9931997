"""Writing single files from tasks to the folder that all executors share."""

from __future__ import annotations

import posixpath

from pyarrow import fs


# Stores that Spark and Arrow name differently.
_ARROW_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/", "file:/": "/"}


def arrow_address(path: str) -> str:
    """Arrow's address of a file or folder that is named as Spark does."""
    for spark_name, arrow_name in _ARROW_NAMES.items():
        if path.startswith(spark_name):
            return arrow_name + path[len(spark_name):].lstrip("/")
    return path


def write_file(path: str, content: bytes) -> None:
    """Write a whole file; ``path`` is an absolute path or the URI of a store, as Spark takes it."""
    store, name = fs.FileSystem.from_uri(arrow_address(path))
    store.create_dir(posixpath.dirname(name), recursive=True)
    with store.open_output_stream(name + ".partial") as out:
        out.write(content)
    store.move(name + ".partial", name)
