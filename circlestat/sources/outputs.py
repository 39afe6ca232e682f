"""Output folders that a stopped job can complete and no job overwrites.

An output is first written whole to a hidden folder inside its own, then its files are moved up
and a ``_SUCCESS`` marker ends the job. Readers skip hidden folders. A rerun after a stop while
writing begins anew beside the remains; after a stop while moving it only moves what is left. So
the output holds every row once, and nothing ever has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_STAGED = "_staged-"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def entry_names(spark: SparkSession, path: str) -> set[str] | None:
    """The names in a folder, or None if it does not exist."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return None
    return {entry.getPath().getName() for entry in files.listStatus(folder)}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the folder's last write has ended well."""
    return "_SUCCESS" in (entry_names(spark, path) or ())


def write_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and publish its files as the output ``path``.

    ``write`` must refuse a folder that exists, as Spark's writers do. It is given ``path``
    itself to refuse when that is complete or holds files of another origin.
    """
    names = entry_names(spark, path) or set()
    whole = sorted(n for n in names if n.startswith(_STAGED) and is_complete(spark, f"{path}/{n}"))
    if "_SUCCESS" in names or (not whole and any(n[0] not in "_." for n in names)):
        return write(path)
    if not whole:
        whole = [_STAGED + uuid.uuid4().hex]
        write(f"{path}/{whole[0]}")
    files, folder = _folder(spark, path)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    for entry in files.listStatus(new_path(folder, whole[0])):
        name = entry.getPath().getName()
        if name[0] not in "_." and not files.rename(entry.getPath(), new_path(folder, name)):
            raise OSError(f"cannot move {name} to {path}")
    files.create(new_path(folder, "_SUCCESS")).close()


def write_outputs(spark: SparkSession,
                  outputs: list[tuple[str, Callable[[], DataFrame]]]) -> None:
    """Write the Parquet outputs of one job, leaving out those an earlier try completed.

    If all of them are complete, the job has been run already and nothing is written.
    """
    waiting = [(path, rows) for path, rows in outputs if not is_complete(spark, path)]
    if not waiting:
        raise FileExistsError(f"already loaded: {', '.join(path for path, _ in outputs)}")
    for path, rows in waiting:
        write_output(spark, path, rows().write.parquet)
