"""Utilities for shared storage paths, and checkpoints that truncate lineage and survive executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyflow.errors import OutputExistsError, TallyflowError

# The placeholder Spark uses in partition directory names for a null or empty value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# The spill directories that the innermost `spill_and_clean_up` call will delete.
_intermediate_spills: ContextVar[list[OwnFolder]] = ContextVar("passing_spills")


def is_uri(path: str) -> bool:
    """Return whether the path has a URI scheme, as in `s3a://bucket/folder`."""
    return re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path) is not None


class Location:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def data_files(self) -> dict[str, int]:
        """Map file name to size in bytes for the files directly in this directory that Spark would read."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return {
            name: entry.getLen()
            for name, entry in named_entries
            if not name.startswith(("_", ".")) and entry.isFile()
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def partitions(self, depth: int) -> list[str]:
        """List the relative paths of partition directories `depth` levels down. Depth 0 gives the empty path."""
        if depth == 0:
            return [""]
        children = (
            (name, (self / name).partitions(depth - 1))
            for name in sorted(self.names())
            if "=" in name
        )
        return [
            f"{name}/{subpath}".rstrip("/")
            for name, subpaths in children
            for subpath in subpaths
        ]

    def move_to(self, target: Location) -> None:
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OutputExistsError(f"cannot move {self.uri} to {target.uri}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a small JSON file. Never overwrites an existing file."""
        self._draft(self._fs, value).move_to(self)

    def replace_json(self, value: Any) -> None:
        """Atomically create or replace a small JSON file."""
        # Bypass local checksums: the sidecar file would need a second rename, breaking atomicity.
        fs = self._fs.getRawFileSystem() if self.uri.startswith("file:") else self._fs
        temp_file = self._draft(fs, value)
        if not fs.rename(temp_file._path, self._path):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            gateway = self._spark.sparkContext._gateway
            options = gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(self._path.toUri(), fs.getConf()).rename(
                temp_file._path, self._path, options
            )

    def _draft(self, fs: Any, value: Any) -> Location:
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        return temp_file


class OwnFolder(Location):
    """A library-managed directory with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only `subpath` within it."""
        self._fs.delete((self / subpath)._path, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise TallyflowError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyflow-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return a job's output URI: `output_dir` if given, otherwise a new path under the checkpoint directory."""
    if output_dir is not None:
        return Location(spark, output_dir).uri
    return OwnFolder(spark, get_checkpoint_folder(spark), "job").uri


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory to avoid recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so downstream plans get accurate size statistics and column pruning."""
    spark = rows.sparkSession
    spill_dir = OwnFolder(spark, get_checkpoint_folder(spark), "spill")
    _intermediate_spills.get([]).append(spill_dir)
    rows.write.parquet(spill_dir.uri)
    spill_dir.discard_on_exit()
    return spark.read.schema(rows.schema).parquet(spill_dir.uri)


def spill_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Spill the result of `build`, then delete the intermediate spills it created."""
    spill_dirs: list[OwnFolder] = []
    try:
        context = copy_context()
        context.run(_intermediate_spills.set, spill_dirs)
        return spill(context.run(build))
    finally:
        for spill_dir in spill_dirs:
            spill_dir.discard()


@contextmanager
def spilled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Spill `rows` for the duration of a `with` block. They are read back with `spark`, whatever their session."""
    spill_dir = OwnFolder(spark, get_checkpoint_folder(spark), "spill")
    try:
        rows.write.parquet(spill_dir.uri)
        yield spark.read.schema(rows.schema).parquet(spill_dir.uri)
    finally:
        spill_dir.discard()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )
