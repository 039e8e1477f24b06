"""The import/export format: one self-contained ``<symbol>/<interval>/<year>.parquet`` file per partition.

The files can be read individually without Spark. Series state is stored as a single JSON document.
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, regexp_extract, xxhash64
from pyspark.sql.types import MapType, StructType

from barvault.location import Location, empty_table, source_path
from barvault.operators.filters import with_year
from barvault.operators.joins import task_count
from barvault.schema import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    INTEGER,
    PARTITION_KEY,
    SERIES_KEY,
    SERIES_SCHEMA,
    STATE_SCHEMA,
    TEXT,
    record,
)
from barvault.scratch import materialize
from barvault.sources.arrow_files import ArrowFolder, write_file_atomically

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_ROW_GROUP = 64
_UNSAFE_NAME_PATTERN = re.compile(r"\A(?:[._%]|\Z)|[/\\:\x00-\x1f]")


def export_year_files(bars: DataFrame, folder: Location) -> int:
    """Write one time-sorted file per symbol, interval and year, and return the number of files."""
    return write_year_files(with_year(bars), folder).count()


def write_year_files(bars: DataFrame, folder: Location) -> DataFrame:
    """Write bars that already have a ``year`` column, and return ``symbol, interval, year, path`` for each file.

    A row with a null ``open_time`` is a placeholder for an empty file and is not written. Spark's writer does not
    support custom file names, so tasks write the files with Arrow.
    """
    target = ArrowFolder.of(folder)
    return materialize(
        bars.select(*BAR_COLUMNS, "year")
        .repartition(task_count(bars.sparkSession), *PARTITION_KEY)
        .sortWithinPartitions(xxhash64(*PARTITION_KEY), *PARTITION_KEY, "open_time")
        .mapInArrow(
            lambda batches: _write_files(batches, target),
            record(SERIES_SCHEMA, year=INTEGER, path=TEXT),
        )
    )


def import_year_files(folder: Location) -> DataFrame:
    """Read exported bars with the relative ``path`` of their source file. A missing folder returns no rows."""
    if not folder.exists():
        return empty_table(folder.spark, record(BAR_SCHEMA, path=TEXT))
    bars = folder.spark.read.schema(BAR_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return bars.withColumn("path", source_path(3))


def export_state_file(state: DataFrame, file: Location) -> bool:
    """Write state in the ``import_state_file`` format, omitting nulls. Return True if written, False if unchanged.

    The output is a single file with a few lines per series, so it is built on the driver.
    """
    pairs = {}
    for row in state.select(*STATE_SCHEMA.names).toLocalIterator():
        fields = {
            name: value
            for name, value in row.asDict().items()
            if name not in SERIES_KEY and value is not None
        }
        pairs[f"{row.symbol}:{row.interval}"] = fields
    document = json.dumps({"pairs": pairs}, indent=2, sort_keys=True) + "\n"
    if file.exists() and file.read_text() == document:
        return False
    write_file_atomically(
        *ArrowFolder.of(file).connect(), lambda stream: stream.write(document.encode())
    )
    return True


def import_state_file(file: Location) -> DataFrame:
    """Read series state from a JSON document ``{"pairs": {"<symbol>:<interval>": {<field>: <number>}}}``."""
    value_schema = StructType(
        [field for field in STATE_SCHEMA if field.name not in SERIES_KEY]
    )
    document = file.spark.read.json(
        file.path,
        record(pairs=MapType(TEXT, value_schema)),
        multiLine=True,
        mode="FAILFAST",
    )
    key_cols = [
        regexp_extract("key", r"(?s)\A(.*):(.*)\z", group).alias(name)
        for group, name in enumerate(SERIES_KEY, 1)
    ]
    return document.select(explode("pairs")).select(*key_cols, "value.*")


def _encode_folder_name(name: str) -> str:
    """Hex-encode ``name`` with a ``%`` prefix if it is unsafe, such as a hidden name or a path traversal."""
    return f"%{name.encode().hex()}" if _UNSAFE_NAME_PATTERN.search(name) else name


def _write_files(
    batches: Iterator[pa.RecordBatch], target: ArrowFolder
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = target.connect()
    for (symbol, interval, year), group in groupby(
        _split_by_partition(batches), key=itemgetter(0)
    ):
        path = f"{_encode_folder_name(symbol)}/{_encode_folder_name(interval)}/{year}.parquet"
        write_file_atomically(
            file_system,
            f"{base_path}/{path}",
            partial(_write_parquet, map(itemgetter(1), group)),
        )
        yield pa.record_batch(
            {"symbol": [symbol], "interval": [interval], "year": [year], "path": [path]}
        )


def _write_parquet(pieces: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
    row_group = list(islice(pieces, _BATCHES_PER_ROW_GROUP))
    with pq.ParquetWriter(stream, row_group[0].schema) as writer:
        while row_group:
            table = pa.Table.from_batches(row_group)
            writer.write_table(table.filter(table["open_time"].is_valid()))
            row_group = list(islice(pieces, _BATCHES_PER_ROW_GROUP))


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys, bars = batch.select(PARTITION_KEY).columns, batch.select(BAR_COLUMNS)
        boundaries = (
            np.flatnonzero(
                np.any([pc.not_equal(key[1:], key[:-1]) for key in keys], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key[start].as_py() for key in keys), bars[start:end]
