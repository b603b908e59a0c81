"""Versioned output tables with atomic overwrite, append and upsert.

Each write goes to a new numbered subfolder and becomes visible only once its commit file exists.
Files are never overwritten or deleted, so concurrent readers are unaffected; cleanup of old
versions is left to the storage retention policy. A location supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from larder.operators.joins import null_safe_join_condition
from larder.operators.ranking import first_per_group
from larder.sources import csv_files, files, workspace

COMMIT_FILE = "_FINISHED.json"
LAYERS_PER_FOLD = 16

_VERSION_NAME_PATTERN = re.compile(r"(\d{8})(?:-(.+))?")
_TAG_PATTERN = re.compile(r"[\w.-]+")
_WRITE_OPTIONS = {
    "csv": csv_files.WRITE_OPTIONS,
    "json": {"ignoreNullFields": "false", "compression": "gzip"},
}
_READ_OPTIONS = {"csv": csv_files.READ_OPTIONS}
_PARTITION_COLUMN = "part"

# Maps each partition folder name to its layers, oldest first, as (version name, compaction level).
Layers = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class Version:
    folder: str
    record: dict

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class VersionedFolder:
    """A folder of numbered versions, each committed by writing a JSON metadata file.

    With ``sole_writer`` (e.g. in a streaming query), the folder is listed once and new versions
    are tracked in memory.
    """

    def __init__(self, spark: SparkSession, location: str, sole_writer: bool = False):
        workspace.init_workspace(spark)
        self.spark = spark
        self.location = location
        self._known = self._list() if sole_writer else None

    def named(self, name: str) -> Version:
        if version := self._finished(name):
            return version
        raise FileNotFoundError(f"no finished version {name!r} in {self.location}")

    def latest(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``tag``."""
        return next(filter(None, map(self._finished, reversed(self._names(tag)))), None)

    def publish(
        self, write_fn: Callable[[str], dict], tag: str | None = None
    ) -> Version:
        """Write and commit a new version, or return the one already committed under ``tag``.

        ``write_fn`` receives the version's folder and returns its commit metadata.
        """
        if tag is not None:
            if not _TAG_PATTERN.fullmatch(tag):
                raise ValueError(
                    f"a tag holds only letters, digits, '_', '.' and '-': {tag!r}"
                )
            if published := self.latest(tag):
                return published
        existing = self._names()
        name = f"{int(existing[-1][:8]) + 1 if existing else 1:08d}" + (
            f"-{tag}" if tag else ""
        )
        if self._known is not None:
            _index_by_tag(self._known, name, tag)
        folder = f"{self.location}/{name}"
        metadata = write_fn(folder)
        files.write_json(self.spark, f"{folder}/{COMMIT_FILE}", metadata)
        return Version(folder, metadata)

    def _finished(self, name: str) -> Version | None:
        folder = f"{self.location}/{name}"
        if not files.exists(self.spark, f"{folder}/{COMMIT_FILE}"):
            return None
        return Version(folder, files.read_json(self.spark, f"{folder}/{COMMIT_FILE}"))

    def _names(self, tag: str | None = None) -> list[str]:
        return (self._list() if self._known is None else self._known).get(tag, [])

    def _list(self) -> dict[str | None, list[str]]:
        names_by_tag = {}
        for name in files.child_names(self.spark, self.location):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                _index_by_tag(names_by_tag, name, match[2])
        return names_by_tag


def _index_by_tag(
    names_by_tag: dict[str | None, list[str]], name: str, tag: str | None
) -> None:
    for key in {None, tag}:
        names_by_tag.setdefault(key, []).append(name)


class StoredTable:
    """A table stored as its latest full snapshot plus either appends or upserts made since.

    Each write stores only its own rows, as a new layer. Sixteen layers at the same level are
    compacted into one at the next level, so a row is rewritten once for every 16x growth of the
    table's history.

    ``part`` is a low-cardinality expression over the keys, such as a date, that partitions the
    table. Partitions are read and compacted independently. Writes with a ``tag`` are idempotent,
    so it is safe to restart a job or replay a micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        *,
        part: Column | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.file_format = file_format
        self.part = None if part is None else coalesce(part.cast("string"), lit("none"))
        self.versions = VersionedFolder(spark, location, sole_writer)

    def exists(self, tag: str | None = None) -> bool:
        return self.versions.latest(tag) is not None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._rows_of(self._write(rows, "replace", {}))

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._add_layer(rows, "append", tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as read back from storage."""
        if not self.keys:
            raise ValueError("an upsert needs the table's keys")
        return self._add_layer(rows, "upsert", tag)

    def read(self, empty_as: StructType | str | None = None) -> DataFrame:
        """Read the current contents of the table.

        If nothing has been committed yet, return an empty DataFrame with schema ``empty_as``, or
        raise ``FileNotFoundError`` if no schema is given.
        """
        latest = self.versions.latest()
        if latest is None and empty_as:
            return self.spark.createDataFrame([], empty_as)
        if latest is None:
            raise FileNotFoundError(f"no finished table at {self.versions.location}")
        return self._merged(latest.record, latest.record["layers"])

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, without listing others. The table must exist."""
        metadata = self.versions.latest().record
        partitions = {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in rows.select(self.part).distinct().collect()
        }
        return self._merged(
            metadata,
            {
                p: entries
                for p, entries in metadata["layers"].items()
                if p in partitions
            },
        )

    def _add_layer(self, rows: DataFrame, mode: str, tag: str | None) -> DataFrame:
        latest = self.versions.latest()
        if latest and latest.record["mode"] not in ("replace", mode):
            raise ValueError(
                f"{self.versions.location} takes appends or upserts, but not both"
            )
        version = self._write(
            rows, mode, latest.record["layers"] if latest else {}, tag=tag
        )
        while self._fold(self.versions.latest().record):
            pass
        return self._rows_of(version)

    def _fold(self, metadata: dict) -> bool:
        """Compact the newest layers of each partition that has enough; return whether any did."""
        to_compact = {}
        retained = dict(metadata["layers"])
        for partition, layers in metadata["layers"].items():
            _, newest_group = next(groupby(level for _, level in reversed(layers)))
            if (num_layers := len(list(newest_group))) >= LAYERS_PER_FOLD:
                retained[partition], to_compact[partition] = (
                    layers[:-num_layers],
                    layers[-num_layers:],
                )
        if to_compact:
            levels = {
                partition: layers[-1][1] + 1 for partition, layers in to_compact.items()
            }
            self._write(
                self._merged(metadata, to_compact), metadata["mode"], retained, levels
            )
        return bool(to_compact)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        kept: Layers,
        levels: dict[str, int] | None = None,
        tag: str | None = None,
    ) -> Version:
        def write_version(folder: str) -> dict:
            writer, partitions = rows.write, [""]
            if self.part is not None:
                partitioned_df = rows.withColumn(_PARTITION_COLUMN, self.part).hint(
                    "rebalance", _PARTITION_COLUMN
                )
                writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
            writer.save(
                folder, self.file_format, **_WRITE_OPTIONS.get(self.file_format, {})
            )
            if self.part is not None:
                partitions = [
                    p
                    for p in files.child_names(self.spark, folder)
                    if p.startswith(_PARTITION_COLUMN)
                ]
            name = folder.rpartition("/")[2]
            updated_layers = {
                p: [*kept.get(p, []), (name, levels[p] if levels else 0)]
                for p in partitions
            }
            return {
                "mode": mode,
                "keys": self.keys,
                "format": self.file_format,
                "schema": rows.schema.jsonValue(),
                "layers": kept | updated_layers,
            }

        return self.versions.publish(write_version, tag)

    def _rows_of(self, version: Version) -> DataFrame:
        layers = version.record["layers"]
        new_layers = {
            p: entries[-1:]
            for p, entries in layers.items()
            if entries[-1][0] == version.name
        }
        return self._load(version.record, new_layers)

    def _merged(self, metadata: dict, layers: Layers) -> DataFrame:
        delta_layers = {p: entries[1:] for p, entries in layers.items()}
        if metadata["mode"] != "upsert" or not any(delta_layers.values()):
            return self._load(metadata, layers)
        base_df = self._load(
            metadata, {p: entries[:1] for p, entries in layers.items()}
        )
        keys = metadata["keys"]
        # Version numbers are zero-padded, so newer files sort last by path.
        delta_df = self._load(metadata, delta_layers).withColumn(
            "_path", col("_metadata.file_path")
        )
        updates_df = first_per_group(delta_df, keys, [desc("_path")]).drop("_path")
        return base_df.join(
            updates_df, null_safe_join_condition(base_df, updates_df, keys), "left_anti"
        ).unionByName(updates_df)

    def _load(self, metadata: dict, layers: Layers) -> DataFrame:
        location = self.versions.location
        return self.spark.read.load(
            [
                f"{location}/{name}/{p}"
                for p, entries in layers.items()
                for name, _ in entries
            ],
            metadata["format"],
            StructType.fromJson(metadata["schema"]),
            **_READ_OPTIONS.get(metadata["format"], {}),
        )
