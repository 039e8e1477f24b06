"""Paths on any file system Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode, when
from pyspark.sql.types import StructType

from barvault.schema import VOLUME_COLUMNS

# Parquet pages have their own checksums, so on local disk Hadoop's ".crc" sidecar files only
# double the file count. These options have no effect on other file systems.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Delta encoding compresses sorted timestamps very well, and dictionary encoding is wasted on high-cardinality columns.
_ENCODINGS = {"parquet.writer.version": "v2"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("open_time", "close_time", *VOLUME_COLUMNS)
}


@dataclass(frozen=True)
class Location:
    """A file or folder path and the Spark session used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, such as ``file:/data/bars``."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def hadoop_settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop settings whose keys start with ``prefix``, with the prefix stripped."""
        return dict(
            self.spark._jsparkSession.sessionState()
            .newHadoopConf()
            .getPropsWithPrefix(prefix)
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern such as ``a=*/b=*``."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        )

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return [entry.getPath().getName() for entry in entries]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def _matches(self, pattern: str) -> Sequence:
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"{self.path} would be read as a pattern, and its content could be missed"
            )
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file via a temporary file and a rename, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_table(self, schema: StructType) -> DataFrame:
        """Read this Parquet table with the given schema. Return an empty DataFrame if the path does not exist."""
        if not self.exists():
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(_quote_column, schema.names))
        )

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
        parquet_writer(df).save(self.path)
        return self.read_table(df.schema)


class TemporaryFolder(Location):
    """A uniquely named temporary folder owned by this application. No other location is ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        """Create the folder under ``parent``. It is deleted on application exit unless discarded earlier."""
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


def _quote_column(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer configured with the options shared by all tables."""
    return df.write.format("parquet").options(**_NO_CHECKSUM_FILES, **_ENCODINGS)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("path")


def source_path(num_segments: int, url_col: str = "_metadata.file_path") -> Column:
    """Return the last ``num_segments`` segments of each row's source file path, URL-decoded."""
    tail = substring_index(url_col, "/", -num_segments)
    return when(
        tail.contains("%"), url_decode(replace(tail, lit("+"), lit("%2B")))
    ).otherwise(tail)
