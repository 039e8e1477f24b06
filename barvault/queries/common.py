"""The fixed reference time for the predefined queries, and scratch storage helpers for queries that write."""

from pyspark.sql import DataFrame, SparkSession

from barvault.location import Location
from barvault.scratch import create_scratch_folder
from barvault.sources.vault import Vault

# 2025-01-02 00:00 UTC. The current time is fixed so that every query is reproducible.
NOW_MS = 1_735_776_000_000


def output(spark: SparkSession, name: str) -> Location:
    """Return a temporary location for a new table, valid until the application exits."""
    return create_scratch_folder(spark, "query") / name


def create_scratch_vault(
    spark: SparkSession, bars: DataFrame | None = None, state: DataFrame | None = None
) -> Vault:
    """Create a temporary vault, optionally seeded with bars and state."""
    vault = Vault(output(spark, "vault"))
    if bars is not None:
        vault.bars.create(bars)
    if state is not None:
        vault.state.replace(state)
    return vault
