"""Tables with an explicit schema. Reading an unwritten table returns an empty DataFrame."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbwatch.runtime import run_concurrently
from kerbwatch.schemas import LONG, build_schema
from kerbwatch.storage import folders

FILE_FORMATS = ("csv", "parquet")

# RFC 4180 quoting. Spark's defaults would lose backslashes, line breaks and microseconds.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
}
# Empty fields are always read as null; a sentinel nullValue preserves "" as an empty string.
_READ_OPTIONS = {"csv": _CSV_DIALECT | {"multiLine": "true", "nullValue": "\t(null)\t"}}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Table:
    """A file-based table, partitioned by the ``partition_by`` columns.

    Several tables can share ``path`` and its top-level partitions. Each then has its own
    ``labels``, which become static ``name=value`` partitions directly below the top level.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(self.locations())

    def locations(self, partitions: Iterable | None = None) -> list[str]:
        """Return existing paths or globs for the whole table or the given top-level partitions."""
        if partitions is not None:
            return folders.filter_existing_paths(
                self.spark, [*map(self.partition_path, partitions)]
            )
        if self.labels:
            pattern = self._folder("*")
            return [pattern] if folders.glob_paths(self.spark, pattern, most=1) else []
        return folders.filter_existing_paths(self.spark, [self.path])

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or only those with the given values of the first partition column.

        Passing ``partitions`` avoids listing every file in a table with a long history.
        """
        paths = self.locations(partitions)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(**_READ_OPTIONS.get(self.file_format, {}))
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.load(paths, self.file_format, self.schema).select(
            *self.schema.names
        )

    def overwrite(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``df``.

        Dynamic partition overwrite skips partitions that receive no rows. For a table with one
        partition level, ``partitions`` lists those to truncate in that case, such as the date of a
        rerun with no results. Marker files created before the write identify skipped partitions.
        """
        marker_name = f"_REPLACING-{uuid.uuid4().hex}"
        marker_paths = [f"{path}/{marker_name}" for path in self.locations(partitions)]
        for path in marker_paths:
            folders.create_marker(self.spark, path)
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="DYNAMIC"
        )
        for path in folders.filter_existing_paths(self.spark, marker_paths):
            self._overwrite_with_nothing(path.removesuffix(f"/{marker_name}"))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._writer(df).save(self.path, mode="append")

    def partition_path(self, value: date | int) -> str:
        """Return the directory for a value of the first partition column."""
        if type(value) not in (date, int):
            raise TypeError(
                f"a partition is named by a date or a whole number, not by {value!r}"
            )
        return self._folder(value)

    def _folder(self, value: object) -> str:
        partition_spec = {self.partition_by[0]: value, **self.labels}
        return "/".join(
            [self.path, *(f"{name}={val}" for name, val in partition_spec.items())]
        )

    def _overwrite_with_nothing(self, partition_path: str) -> None:
        writer = create_empty_df(self.spark, self.schema).drop(*self.partition_by).write
        writer.save(partition_path, self.file_format, "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.to(self.schema)
        if self.labels:
            output_df = output_df.withColumns(
                {name: lit(val) for name, val in self.labels.items()}
            )
        writer = output_df.write.format(self.file_format)
        writer = writer.options(
            **_WRITE_OPTIONS.get(self.file_format, {}), **self.write_options
        )
        partition_cols = (*self.partition_by[:1], *self.labels, *self.partition_by[1:])
        return writer.partitionBy(*partition_cols) if partition_cols else writer


@dataclass(frozen=True)
class TableLocation:
    """The location of a table in an output directory, ``<root>/<name>`` by default.

    ``by`` names an integer column that identifies independent runs. Each run then gets a top-level
    partition for all its tables, and this table is stored in ``<root>/<by>=<id>/table=<name>``.
    """

    spark: SparkSession
    root: str
    name: str
    by: tuple[str, ...] = ()

    def table(
        self,
        schema: StructType,
        file_format: str,
        partition_cols: tuple[str, ...] = (),
        **options: str,
    ) -> Table:
        """Return the table at this location, with the ``by`` column prepended to ``schema``."""
        schema = build_schema(build_schema(**dict.fromkeys(self.by, LONG)), schema)
        partition_cols = (*self.by, *partition_cols)
        if self.by:
            labels = {"table": self.name.rpartition("/")[2]}
            return Table(
                self.spark,
                self.root,
                schema,
                file_format,
                partition_cols,
                options,
                labels,
            )
        return Table(
            self.spark,
            f"{self.root}/{self.name}",
            schema,
            file_format,
            partition_cols,
            options,
        )

    def copy(
        self, schema: StructType, file_format: str, partition_cols: tuple[str, ...] = ()
    ) -> Table:
        """Return the table for one export format, in a subdirectory named after that format."""
        table = self.table(schema, file_format, partition_cols)
        if self.by:
            return replace(table, labels={**table.labels, "format": file_format})
        return replace(table, path=f"{table.path}/{file_format}")


class DualFormatExport:
    """A table exported as both CSV and Parquet."""

    def __init__(self, location: TableLocation, schema: StructType) -> None:
        self._spark = location.spark
        self.csv = location.copy(schema, "csv")
        self.parquet = location.copy(schema, "parquet")

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read the export stored in ``file_format``."""
        return {"csv": self.csv, "parquet": self.parquet}[file_format].read()

    def overwrite(self, df: DataFrame) -> None:
        """Write both formats concurrently. ``df`` is evaluated twice, so it should be cheap."""
        tables = (self.csv, self.parquet)
        run_concurrently(
            self._spark, *(partial(table.overwrite, df) for table in tables)
        )


@dataclass(frozen=True)
class VersionedDirectory:
    """Rotating version directories under ``path``, used to replace a dataset atomically.

    A version is committed once its directory has a marker file, and the highest-numbered marker
    identifies the current version, so a partial write does not affect it. Once ``kept`` directories
    exist, each new version overwrites the oldest, so a reader can outlast ``kept - 1`` more writes.
    """

    spark: SparkSession
    path: str
    kept: int

    def current(self) -> str | None:
        """Return the directory name of the current version, if any."""
        commits = self._completed()
        return max(commits, key=commits.get, default=None)

    def publish(self, write_version: Callable[[str], None]) -> None:
        """Call ``write_version`` with the directory name to write to, then commit that version."""
        commits = self._completed()
        dir_names = [f"v{slot:06d}" for slot in range(1, max(self.kept, 2) + 1)]
        oldest_dir = min(dir_names, key=lambda name: commits.get(name, 0))
        write_version(oldest_dir)
        next_version = max(commits.values(), default=0) + 1
        folders.create_marker(
            self.spark, f"{self.path}/{oldest_dir}/_COMPLETE-{next_version}"
        )

    def _completed(self) -> dict[str, int]:
        """Map directories to their latest version. Unnumbered markers use the directory number."""
        marker_paths = folders.glob_paths(self.spark, f"{self.path}/v*/_COMPLETE*")
        matches = filter(
            None,
            (re.search(r"/(v(\d+))/_COMPLETE-?(\d*)$", path) for path in marker_paths),
        )
        return {
            name: version
            for version, name in sorted((int(m[3] or m[2]), m[1]) for m in matches)
        }


class VersionedTable:
    """A Parquet table that is replaced atomically and can be derived from its previous version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, kept: int = 8
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._versions = VersionedDirectory(spark, path, kept)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.current() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        current = self._versions.current()
        return (
            self._version(current).read()
            if current
            else create_empty_df(self.spark, self.schema)
        )

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the latest version."""
        self._versions.publish(lambda name: self._version(name).overwrite(df))

    def _version(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", self.schema)


class VersionedExport:
    """A :class:`DualFormatExport` whose two formats are replaced in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._schema = schema
        self._versions = VersionedDirectory(spark, path, kept=2)

    @property
    def csv(self) -> Table:
        return self._current().csv

    @property
    def parquet(self) -> Table:
        return self._current().parquet

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read the latest committed version in ``file_format``."""
        return self._current().read(file_format)

    def overwrite(self, df: DataFrame) -> None:
        """Write both formats as a new version alongside the current one, then commit it."""
        self._versions.publish(lambda name: self._version(name).overwrite(df))

    def _current(self) -> DualFormatExport:
        return self._version(self._versions.current() or "unwritten")

    def _version(self, name: str) -> DualFormatExport:
        return DualFormatExport(
            TableLocation(self._versions.spark, self._versions.path, name), self._schema
        )
