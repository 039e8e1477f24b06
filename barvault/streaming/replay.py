"""Replay recorded tables through a streaming job to backfill history or test restart recovery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from barvault.location import parquet_writer
from barvault.schema import DELIVERY_ORDER
from barvault.scratch import create_scratch_folder
from barvault.streaming.job import StreamJob


def replay(job: StreamJob, *tables: DataFrame, instalments: int = 2) -> None:
    """Write all rows of ``tables`` unchanged to landing folders in chunks, restarting the job after each chunk.

    This forces the job to stop midway and resume from its checkpoint alone. Rows are assigned to chunks by a hash
    of their delivery key, so they arrive out of order, as they may in production.
    """
    spark = tables[0].sparkSession
    folders = [create_scratch_folder(spark, "replay") for _ in tables]
    for table, folder in zip(tables, folders):
        delivery_hash = xxhash64(
            *[name for name in DELIVERY_ORDER if name in table.columns]
        )
        chunked = table.withColumn("instalment", pmod(delivery_hash, lit(instalments)))
        parquet_writer(chunked).partitionBy("instalment").save(
            (folder / "waiting").path
        )
        (folder / "landed").make_folder()

    for chunk_index in range(instalments):
        streams = []
        for table, folder in zip(tables, folders):
            staging_dir = folder / "waiting" / f"instalment={chunk_index}"
            landing_dir = folder / "landed"
            if staging_dir.exists():
                staging_dir.move_to(landing_dir / str(chunk_index))
            streams.append(
                spark.readStream.schema(table.schema).parquet(
                    landing_dir.path, recursiveFileLookup=True
                )
            )
        job.start(*streams).awaitTermination()
