"""Raw page ingestion: parse each page once, store its bars and record rejected pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from barvault.location import Location
from barvault.operators import ingest
from barvault.operators.joins import broadcast_if_small, ensure_min_partitions
from barvault.schema import DECODED_SCHEMA, PAGE_KEY, SERIES_KEY
from barvault.scratch import checkpoint, materialize, create_scratch_folder
from barvault.sources.bookkeeping import AppendLog
from barvault.sources.partitions import PartitionedTable
from barvault.sources.vault import Vault

log = logging.getLogger(__name__)


class InvalidPageError(ValueError):
    """Raised when a page fails validation in strict mode."""


@dataclass(frozen=True)
class IngestResult:
    """The accepted deliveries and rejected pages from an ingestion, with page and row counts."""

    deliveries: DataFrame
    rejected: DataFrame
    pages_used: int
    pages_rejected: int
    rows_received: int


def ingest_pages(
    pages: DataFrame, output: Location | None = None, *, strict: bool = False
) -> IngestResult:
    """Decode pages in a single pass into a new table at ``output``, which defaults to a scratch folder.

    Typed deliveries go to the ``verdict=ok`` partition and all other pages to their verdict's partition, so the table
    also records each rejected batch. With ``strict``, an invalid page raises ``InvalidPageError`` before any write.
    """
    output = output or create_scratch_folder(pages.sparkSession, "intake") / "decoded"
    result = _decode_and_write(pages, output, strict=strict, for_archive=False)
    _warn_if_rejected(result, output)
    return result


def ingest_and_quarantine(
    pages: DataFrame,
    output: Location,
    quarantine: AppendLog,
    load_name: str,
    *,
    strict: bool = False,
) -> IngestResult:
    """Like ``ingest_pages``, but for an archive: also append rejected pages to ``quarantine`` under ``load_name``."""
    result = _decode_and_write(pages, output, strict=strict, for_archive=True)
    if result.pages_rejected:
        quarantine.append(result.rejected, load_name)
    _warn_if_rejected(result, quarantine.location / f"load={load_name}")
    return result


def log_new_pages(vault: Vault, pages: DataFrame, *, strict: bool = False) -> None:
    """Parse new pages into the vault's page log and quarantine the invalid ones.

    Already ingested pages are identified by key only. A retry after a crash reprocesses the same pages and
    overwrites their quarantine load.
    """
    loads = vault.pages.loads()
    if loads:
        ingested_pages = vault.pages.read().filter(coalesce("pos", lit(0)) == 0)
        new_keys = checkpoint(
            pages.select(*PAGE_KEY).join(ingested_pages, list(PAGE_KEY), "left_anti")
        )
        min_batch_id, max_batch_id = new_keys.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        if min_batch_id is None:
            return
        # Batch ids increase over time, so this range filter prunes most old files and row groups.
        candidate_pages = pages.filter(
            col("batch_id").between(min_batch_id, max_batch_id)
        )
        pages = candidate_pages.join(
            broadcast_if_small(new_keys), list(PAGE_KEY), "left_semi"
        )
    load_location = vault.pages.next_load()
    ingest_and_quarantine(
        pages,
        load_location,
        vault.quarantine,
        f"pages-{max(loads, default=0) + 1}",
        strict=strict,
    )
    vault.pages.seal(load_location)


def _decode_and_write(
    pages: DataFrame, output: Location, *, strict: bool, for_archive: bool
) -> IngestResult:
    pages = ensure_min_partitions(pages)
    if strict:
        invalid_page = (
            ingest.get_rejected_pages(
                ingest.check_pages(pages, for_archive=for_archive)
            )
            .drop("body")
            .first()
        )
        if invalid_page:
            raise InvalidPageError(
                f"batch {invalid_page.batch_id} is unsound: {invalid_page.verdict}"
            )
    table = PartitionedTable(output, DECODED_SCHEMA, ["verdict"])
    table.create(ingest.decode_pages(pages, for_archive=for_archive))
    decoded = table.read()
    counts = decoded.agg(*ingest.page_counters()).first()
    return IngestResult(
        ingest.get_accepted_rows(decoded), ingest.get_rejected_pages(decoded), *counts
    )


def _warn_if_rejected(result: IngestResult, location: Location) -> None:
    if result.pages_rejected:
        log.warning(
            "rejected %d of %d pages; all are in %s",
            result.pages_rejected,
            result.pages_used,
            location.path,
        )


def validate_pages(pages: DataFrame, quarantine: Location) -> DataFrame:
    """Write invalid pages to ``quarantine`` and return the validation result for every page."""
    result_columns = ["verdict", "klines", "bad_measures"]
    rejected_body = when(ingest.is_rejected(), col("body")).alias("body")
    validated = ingest.summarise_page_validation(
        ingest.check_pages(ensure_min_partitions(pages))
    )
    validated = materialize(
        validated.select("batch_id", *SERIES_KEY, *result_columns, rejected_body)
    )
    quarantine.write_table(ingest.get_rejected_pages(validated))
    return validated.select("batch_id", *result_columns)
