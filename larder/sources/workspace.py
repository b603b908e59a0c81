"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_LOCK = threading.Lock()
_SCRATCH_ROOTS: dict[str, str] = {}
_SCOPED_SCRATCH_ROOT: ContextVar[str | None] = ContextVar("scratch_root", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_temporary_folder(
            spark, Path(tempfile.gettempdir()).as_uri()
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def init_workspace(spark: SparkSession) -> str:
    """Create the scratch root and ship this package to the executors, once per application."""
    app_id = spark.sparkContext.applicationId
    with _LOCK:
        if app_id not in _SCRATCH_ROOTS:
            root = files.make_temporary_folder(spark, get_shared_folder(spark))
            _ship_package(spark, root)
            _SCRATCH_ROOTS[app_id] = root
        return _SCRATCH_ROOTS[app_id]


def _ship_package(spark: SparkSession, folder: str) -> None:
    if not _PACKAGE_DIR.is_dir():
        return  # Imported from a --py-files archive, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = f"{folder}/larder-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(location)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path scoped to the enclosing ``temporary_scratch`` block or the application."""
    return f"{_SCOPED_SCRATCH_ROOT.get() or init_workspace(spark)}/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't leak storage."""
    with files.temporary_folder(spark, init_workspace(spark)) as folder:
        token = _SCOPED_SCRATCH_ROOT.set(folder)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_ROOT.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike caching, this survives executor loss, allows column pruning for each reader, and gives
    the optimizer accurate size statistics.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df``, preserving its partitioning. Intended for narrow DataFrames."""
    init_workspace(df.sparkSession)
    return df.checkpoint()
