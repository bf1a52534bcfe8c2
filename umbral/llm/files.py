"""Files that tasks write to and read from the cluster's shared storage, whatever its kind."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def new_file(folder: str, ending: str):
    """A file name not used before, so that a repeated task never meets its predecessor's, and its open stream."""
    name = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = _located(name)
    store.create_dir(path.rpartition("/")[0])
    return name, store.open_output_stream(path, compression=None)


def open_file(name: str):
    store, path = _located(name)
    return store.open_input_file(path)


def _located(name: str):
    scheme, colon, rest = name.partition(":")
    if scheme == "file" and colon:
        name = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(name)


def one_task_each(files: DataFrame, name: str = "file") -> DataFrame:
    """The rows dealt so that each file is read by a task of its own, or nearly."""
    return files.repartitionByRange(max(1, files.count()), name)
