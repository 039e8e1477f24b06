"""Command-line interface. Each command runs one job on a vault; launch with ``spark-submit`` or ``python -m``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from barvault.location import Location
from barvault.operators.coverage import base_series
from barvault.operators.fetching import plan_next_requests
from barvault.plans.publish import PublicFolder
from barvault.plans.refresh import rebuild_derived
from barvault.plans.runs import RunSummary, get_unfinished_run
from barvault.plans.update import (
    build_from_pages,
    ingest_and_read_feed,
    update_from_pages,
)
from barvault.session import get_session
from barvault.settings import Settings
from barvault.sources.landed_pages import read_landed_pages
from barvault.sources.vault import Vault
from barvault.sources.year_files import import_state_file, import_year_files
from barvault.streaming.pages import VaultUpdater


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary as a line of JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    overrides = {
        field.name: vars(options).get(field.name) for field in fields(Settings)
    }
    try:
        settings = Settings(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barvault").setLevel(logging.INFO)
    print(
        json.dumps(
            options.job(Vault.at(get_session(), options.vault), settings, options)
        )
    )


def _update(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Repair recent bars and backfill history from landed pages."""
    pages = read_landed_pages(_location(vault, options.pages))
    return _summary_to_dict(
        update_from_pages(
            vault, pages, _symbols_df(vault, options), settings, strict=options.strict
        )
    )


def _build(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Load all landed pages, whatever their age."""
    pages = read_landed_pages(_location(vault, options.pages))
    return _summary_to_dict(
        build_from_pages(
            vault, pages, _symbols_df(vault, options), settings, strict=options.strict
        )
    )


def _abandon(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Give up an interrupted run that cannot finish."""
    if run := get_unfinished_run(vault):
        run.abandon(options.reason)
    return {"abandoned_run": run.entry.number if run else None}


def _stream_pages(
    vault: Vault, settings: Settings, options: argparse.Namespace
) -> dict:
    """Apply the pages that have landed since the last time, as a stream."""
    updater = VaultUpdater(
        vault, _symbols_df(vault, options), settings.derived_intervals
    )
    updater.follow(
        _location(vault, options.pages), every=options.every
    ).awaitTermination()
    return {"micro_batches": updater.batches_applied}


def _write_requests(
    vault: Vault, settings: Settings, options: argparse.Namespace
) -> dict:
    """Write the requests that the fetcher should make next."""
    symbols = _symbols_df(vault, options)
    feed = ingest_and_read_feed(
        vault, read_landed_pages(_location(vault, options.pages)), symbols
    )
    vault.bars.recover()
    requests = plan_next_requests(
        symbols,
        vault.state.read(),
        vault.bars.scan(base_series(symbols)),
        feed,
        settings,
    )
    return {"requests": _location(vault, options.output).write_table(requests).count()}


def _derive(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Rebuild derived intervals from the whole base history."""
    return {
        "derived_rows_written": rebuild_derived(vault.bars, settings.derived_intervals)
    }


def _export(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Publish the changed year files as data/<symbol>/<interval>/<year>.parquet, and then metadata/state.json."""
    vault.bars.recover()
    result = PublicFolder(_location(vault, options.folder)).publish(
        vault.bars.read(), vault.state.read()
    )
    if options.report:
        _location(vault, options.report).write_table(result.files)
    return {"files": result.files.count(), "state_written": result.state_written}


def _import(vault: Vault, settings: Settings, options: argparse.Namespace) -> dict:
    """Upsert the year files under a folder, and take over the state that was published with them."""
    folder = _location(vault, options.folder)
    rows_written = vault.bars.upsert(import_year_files(folder))
    if options.state_file:
        vault.state.replace(import_state_file(_location(vault, options.state_file)))
    elif (public_folder := PublicFolder(folder)).state_file.exists():
        vault.state.replace(public_folder.state())
    return {"rows_written": rows_written}


def _summary_to_dict(summary: RunSummary) -> dict:
    return asdict(summary) | {"rows_written": summary.rows_written}


def _location(vault: Vault, path: str) -> Location:
    return Location(vault.root.spark, path)


def _symbols_df(vault: Vault, options: argparse.Namespace) -> DataFrame:
    return vault.root.spark.range(1).select(
        explode(lit(options.symbols)).alias("symbol")
    )


_OPTIONS = {
    "pages": {
        "required": True,
        "help": "folder of files named <symbol>/<interval>/<batch_id>.json",
    },
    "symbols": {"required": True, "nargs": "+", "help": "the tracked symbols"},
    "folder": {"required": True, "help": "folder of year files"},
    "output": {"required": True, "help": "new folder for the result"},
    "state-file": {
        "help": "JSON document with the state of each series (default: the folder's own)"
    },
    "report": {"help": "new folder for the list of the files that were written"},
    "reason": {"required": True, "help": "why the run is given up, for the journal"},
    "strict": {
        "action": "store_true",
        "help": "fail on an unsound page instead of quarantining it",
    },
    "every": {"help": "keep running and look for pages this often, such as '1 minute'"},
    "now-ms": {
        "type": int,
        "help": "the clock, in epoch milliseconds (default: the current time)",
    },
    "base-interval": {"help": "the collected interval (only 1m)"},
    "derived-intervals": {
        "nargs": "*",
        "help": "the intervals to derive (default: all eight)",
    },
    "repair-lookback-days": {
        "type": int,
        "help": "length of the repair window (default: 3)",
    },
    "backfill-pages": {
        "type": int,
        "help": "pages of history per symbol and run (default: 2)",
    },
    "page-size": {"type": int, "help": "bars per page (default: 1000)"},
}

_FETCH_OPTIONS = "now-ms repair-lookback-days backfill-pages page-size"
_LOAD_OPTIONS = "pages symbols base-interval derived-intervals"

_COMMANDS = {
    "update": (_update, f"{_LOAD_OPTIONS} strict {_FETCH_OPTIONS}"),
    "build": (_build, f"{_LOAD_OPTIONS} strict now-ms"),
    "abandon": (_abandon, "reason"),
    "follow": (_stream_pages, f"{_LOAD_OPTIONS} every"),
    "requests": (_write_requests, f"pages symbols output {_FETCH_OPTIONS}"),
    "derive": (_derive, "derived-intervals"),
    "export": (_export, "folder report"),
    "import": (_import, "folder state-file"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barvault",
        description="Maintain an archive of price bars. @FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "vault", help="root folder of the archive and its bookkeeping"
        )
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
