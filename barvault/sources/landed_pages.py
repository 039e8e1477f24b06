"""Readers for raw pages that a fetcher has saved as ``<symbol>/<interval>/<batch_id>.json``.

By default, Spark skips zero-byte files and folders whose names start with ``_`` or ``.``. Both must be read here: a
crashed fetcher leaves an empty file, and a symbol may have any name. A file is only ignored as temporary if its own
name is hidden or does not end in ``.json``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, split
from pyspark.sql.types import BinaryType, TimestampType

from barvault.functions.klines import require_integer
from barvault.location import Location, empty_table, list_input_files, source_path
from barvault.schema import INTEGER, PAGE_KEY, PAGE_SCHEMA, TEXT, record

_FILE_SCHEMA = record(
    path=TEXT, modificationTime=TimestampType(), length=INTEGER, content=BinaryType()
)
_OPTIONS = {
    "format": "binaryFile",
    "schema": _FILE_SCHEMA,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}

# Spark reads folders matched by a glob even if their names are hidden.
_SERIES_FOLDER_GLOB = "*/*"


def read_landed_pages(folder: Location) -> DataFrame:
    """Return one ``(batch_id, symbol, interval, body)`` row per file. A non-integer file name fails the job.

    Files are only opened if ``body`` is used, and filters on the other columns are pushed down to the file listing.
    """
    if folder.exists() and not folder.has_match(_SERIES_FOLDER_GLOB):
        return empty_table(folder.spark, PAGE_SCHEMA).select(*PAGE_KEY, "body")
    files = _read_files(folder)
    return _files_to_pages(files).unionByName(_empty_files_to_pages(files))


def stream_landed_pages(
    folder: Location, max_files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the non-empty page files. Files must appear atomically, for example by being moved into place.

    An empty file triggers a micro-batch but produces no row; use ``read_empty_pages`` to read those.
    """
    reader = folder.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return _files_to_pages(reader.load((folder / _SERIES_FOLDER_GLOB).path, **_OPTIONS))


def read_empty_pages(folder: Location) -> DataFrame:
    """Return the ``read_landed_pages`` rows for zero-byte files. The folder must contain at least one page."""
    return _empty_files_to_pages(_read_files(folder))


def _read_files(folder: Location) -> DataFrame:
    return folder.spark.read.load((folder / _SERIES_FOLDER_GLOB).path, **_OPTIONS)


def _files_to_pages(files: DataFrame) -> DataFrame:
    return files.select(
        *_extract_page_key(source_path(3)), col("content").cast("string").alias("body")
    )


def _empty_files_to_pages(files: DataFrame) -> DataFrame:
    all_files = list_input_files(files).select(source_path(3, "path").alias("path"))
    empty_files = all_files.join(
        files.select(source_path(3).alias("path")), "path", "left_anti"
    )
    return empty_files.select(*_extract_page_key(col("path")), lit("").alias("body"))


def _extract_page_key(path: Column) -> list[Column]:
    symbol, interval, file_name = (split(path, "/")[i] for i in range(3))
    batch_id = require_integer(regexp_replace(file_name, r"\.json$", ""), "batch_id")
    return [
        column.alias(name)
        for column, name in zip((batch_id, symbol, interval), PAGE_KEY)
    ]
