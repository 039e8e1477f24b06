"""Parquet tables with partition pruning and dynamic partition overwrite."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barvault.location import Location, empty_table, parquet_writer

# Scans of up to this many partitions use explicit paths to avoid listing the whole table.
MAX_NAMED_PARTITIONS = 100_000

# Matches characters that Spark may escape in a path or a glob may misinterpret, and empty values, which Spark replaces.
_NON_LITERAL_PATTERN = re.compile(r"[^A-Za-z0-9_.-]+|\A\Z")

# All files from the same write share a UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``columns`` of its ``schema``. A missing folder is treated as an empty table.

    Updates use Spark's dynamic partition overwrite, which tolerates executor loss but is not atomic across
    partitions, so concurrent writers are not supported.
    """

    location: Location
    schema: StructType
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Return all rows. Files are listed eagerly, so read again after a write."""
        # An explicit schema stops Spark from inferring the partition value "1d" as a number. Empty values read as null.
        return self.location.read_table(self.schema).fillna("", list(self.columns))

    def matching(
        self,
        keys: DataFrame,
        max_named: int = MAX_NAMED_PARTITIONS,
        onward: str | None = None,
    ) -> DataFrame:
        """Read the partitions that match any row of ``keys`` on the partition columns present in ``keys``.

        For the integer column ``onward``, the value in ``keys`` is an inclusive lower bound. Other partitions are not
        listed or opened. With more than ``max_named`` keys, the whole table is listed and semi-joined instead.
        """
        if not self.location.exists():
            return self.read()
        key_cols = [
            name for name in self.columns if name in keys.columns and name != onward
        ]
        hash_expr = "xxhash64({})".format(", ".join(f"`{name}`" for name in key_cols))
        hashed_keys = keys.select(
            *key_cols,
            expr(hash_expr).alias("_hash"),
            expr(onward or "0").alias("_from"),
        )
        key_rows = hashed_keys.distinct().limit(max_named + 1).collect()
        if len(key_rows) > max_named:
            bounds = hashed_keys.groupBy(*key_cols).agg(F.min("_from").alias("_from"))
            return (
                self.read()
                .join(bounds, key_cols)
                .filter(f"{onward or 0} >= _from")
                .select(*self.schema.names)
            )

        partition_glob = (
            "{"
            + ",".join(sorted({self._pattern(row.asDict()) for row in key_rows}))
            + "}"
        )
        if not key_rows or not self.location.has_match(partition_glob):
            return empty_table(self.location.spark, self.schema)
        hashes_by_bound = defaultdict(list)
        for row in key_rows:
            hashes_by_bound[row["_from"]].append(str(row["_hash"]))
        predicates = [
            f"{onward or 0} >= {bound} AND {hash_expr} IN ({','.join(hashes)})"
            for bound, hashes in hashes_by_bound.items()
        ]
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        df = reader.parquet((self.location / partition_glob).path).select(
            *self.schema.names
        )
        return df.fillna("", list(self.columns)).filter(" OR ".join(predicates))

    def _pattern(self, key: dict) -> str:
        """Build a glob for a key's partition folders. It may match extra folders if a value has special characters."""
        return "/".join(
            f"{name}={_NON_LITERAL_PATTERN.sub('*', str(key.get(name, '')))}"
            for name in self.columns
        )

    def create(self, df: DataFrame) -> None:
        """Create the table, failing if it exists. Empty input writes no files."""
        self._writer(df).save(self.location.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.location.path)

    def recover(self) -> None:
        """Restore files left missing by an interrupted ``replace``. Call this before a read-modify-write.

        Spark stages all new partitions, then commits each by deleting the old folder and moving the new one in.
        A crash between those steps leaves the partition in the staging folder, either entirely or, on stores that
        move folders file by file, in part. Partitions that still have their old files are left unchanged.
        """
        for staging_name in self.location.glob(".spark-staging-*"):
            staging_folder = self.location / staging_name
            if (staging_folder / "_temporary").exists() or (
                staging_folder / "_RECOVERED"
            ).exists():
                continue
            for partition in staging_folder.glob(self._pattern({})):
                source = staging_folder / partition
                target = self.location / partition
                staged_files = _list_data_files(source)
                target_files = _list_data_files(target)
                if _extract_write_ids(target_files) <= _extract_write_ids(staged_files):
                    for name in staged_files - target_files:
                        (source / name).move_to(target / name)
            (staging_folder / "_RECOVERED").write_text("")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = parquet_writer(df.select(*self.schema.names)).partitionBy(
            *self.columns
        )
        return writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )


def _list_data_files(folder: Location) -> set[str]:
    return {name for name in folder.names() if name.startswith("part-")}


def _extract_write_ids(file_names: set[str]) -> set[str]:
    return set(_WRITE_ID_PATTERN.findall(" ".join(file_names)))
