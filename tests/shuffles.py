"""Helpers for measuring the shuffle size of an action."""

import os
from collections.abc import Callable
from contextlib import suppress
from glob import glob


def run_with_shuffle_bytes(spark, action: Callable) -> tuple:
    """Run an action and return its result and the total bytes of shuffle files it leaves on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[str]:
        return {
            path
            for local_dir in disk_manager.localDirsString()
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    result = action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += os.path.getsize(path)
    return result, shuffle_bytes
