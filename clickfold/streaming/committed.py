"""A stream source over logs that are written run by run, which hands out complete runs only.

Such a log has one folder per run or batch, ``<log>/run=3`` for instance, and
Spark marks a folder whose files are all in place with ``_SUCCESS``. A plain
file stream takes files as they appear. If a writer stops half-way and writes
its folder again, that stream reads the same rows twice. This source's
offsets are the numbers of complete runs, so it doesn't see such files.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_library

FORMAT = "committed_runs"
#: Rows passed to Spark at a time.
BATCH_ROWS = 10_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else path
    return fs.FileSystem.from_uri(path)


class RowGroup(InputPartition):
    """One row group of a Parquet file, or all of a run's number in ``run``."""

    def __init__(self, file: str, group: int, run: int):
        self.file, self.group, self.run = file, group, run


class RunReader(DataSourceStreamReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema, self.path, self.column = schema, options["path"], options.get("runcolumn", "run")

    def complete_runs(self, after: int, upto: int | None = None) -> dict[int, str]:
        """Folders of complete runs in (after, upto], by number. Only those are looked into."""
        system, root = open_folder(self.path)
        found = {}
        for entry in system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            name, _, number = entry.base_name.partition("=")
            if entry.type == fs.FileType.Directory and name == self.column and number.isdecimal() and after < int(number) <= (int(number) if upto is None else upto):
                found[int(number)] = entry.path
        marks = system.get_file_info([f"{folder}/_SUCCESS" for folder in found.values()])
        return {run: folder for (run, folder), mark in zip(found.items(), marks) if mark.type == fs.FileType.File}

    def initialOffset(self) -> dict:
        self.reached = -1
        return {"run": -1}

    def latestOffset(self) -> dict:
        self.reached = max(self.complete_runs(getattr(self, "reached", -1)), default=getattr(self, "reached", -1))
        return {"run": self.reached}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        system, _ = open_folder(self.path)
        parts = []
        for run, folder in sorted(self.complete_runs(start["run"], end["run"]).items()):
            for file in system.get_file_info(fs.FileSelector(folder)):
                if file.base_name.endswith(".parquet"):
                    groups = pq.read_metadata(file.path, filesystem=system).num_row_groups
                    parts += [RowGroup(file.path, group, run) for group in range(groups)]
        return parts

    def read(self, part: RowGroup) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(self.path)
        target = to_arrow_schema(self.schema)
        with system.open_input_file(part.file) as opened:
            file = pq.ParquetFile(opened, coerce_int96_timestamp_unit="us")
            own = [name for name in target.names if name in file.schema_arrow.names]
            for batch in file.iter_batches(BATCH_ROWS, row_groups=[part.group], columns=own):
                columns = []
                for field in target:
                    if field.name == self.column:
                        columns.append(pa.array([part.run] * len(batch), field.type))
                    elif field.name in own:
                        columns.append(batch.column(field.name).cast(field.type))
                    else:
                        columns.append(pa.nulls(len(batch), field.type))
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    def commit(self, end: dict) -> None:
        """Nothing to release: the log keeps its runs."""


class CommittedRuns(DataSource):
    """Options: ``path`` of the log, and ``runColumn``, the name in its folders (``run`` unless given)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: T.StructType) -> RunReader:
        return RunReader(schema, {name.lower(): value for name, value in self.options.items()})


def register(spark: SparkSession) -> None:
    """Make the format ``committed_runs`` known to a session."""
    ship_library(spark)
    spark.dataSource.register(CommittedRuns)


def run_stream(spark: SparkSession, path: str, schema: T.StructType, run_column: str = "run") -> DataFrame:
    """A stream of the complete runs of the Parquet log at ``path``, with the columns of ``schema``.

    The run's number is among them if ``schema`` has a column of its name. A
    run must be complete before a later one begins, as imports and micro-batches
    are. Columns that a file lacks are null. A log that isn't there yet has no
    runs. The path may be local (shared by all machines), or of any file
    system that pyarrow opens.
    """
    register(spark)
    return spark.readStream.format(FORMAT).schema(schema).option("runColumn", run_column).load(path)
