"""Utilities for reading tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from paperloom.sources.files import escape_glob


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if ``path`` is None.

    Local paths are read on the driver, and URLs through Spark. The content is then shipped with
    the tasks, so executors do not need a copy of the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a path, or set TOKENIZER_DIR to the folder of {default_name}."
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(
        spark.read.format("binaryFile").load(escape_glob(path)).first()["content"]
    )
