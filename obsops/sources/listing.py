"""Listing the files of large folder trees inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.session import checkpoint_root
from obsops.sinks.store import arrow_address

_ENTRY = "path string, is_folder boolean, size_bytes long, mtime timestamp, dir_mtime timestamp"


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for folders in batches:
        for folder in folders["path"]:
            store, name = fs.FileSystem.from_uri(arrow_address(folder))
            own = store.get_file_info(name)
            rows = [(f"{folder.rstrip('/')}/{e.base_name}", e.type == fs.FileType.Directory, e.size, e.mtime, own.mtime)
                    for e in store.get_file_info(fs.FileSelector(name))]
            yield pd.DataFrame(rows, columns=["path", "is_folder", "size_bytes", "mtime", "dir_mtime"])


def list_files(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """(path, size_bytes, mtime, dir_mtime) of all files below ``root`` whose path fits the regular expression.

    One job for each level of the tree; each task lists some of its folders,
    so neither the driver nor one task sees all files.
    """
    checkpoint_root(spark)
    folders, levels = spark.createDataFrame([(root,)], "path string"), []
    while not levels or not folders.isEmpty():
        entries = folders.repartition("path").mapInPandas(_list, _ENTRY).checkpoint(eager=True)
        levels.append(entries.where(~F.col("is_folder") & F.col("path").rlike(pattern)))
        folders = entries.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels).drop("is_folder")
