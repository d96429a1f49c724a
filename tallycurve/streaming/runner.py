"""Read input tables as streams and write streams to keyed tables.

Counts can be revised weeks later, so jobs do not use watermarks and never drop late data. Spark
may replay a micro-batch after a restart. Every job's batch handler is idempotent, so this
at-least-once delivery produces exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycurve.sources import files
from tallycurve.sources.keyed_table import KeyedTable
from tallycurve.sources.tables import SCHEMAS, table_path

# Cap the files per micro-batch to limit the work lost if a job fails while processing a backlog.
FILES_PER_BATCH = 1_000


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )

    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")

    # The streaming file source accepts a directory or glob pattern, but not a single file path.
    return reader.parquet(
        files.to_glob_pattern(path) if files.is_file(spark, path) else path
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table, and the handler that writes each micro-batch.

    ``present`` optionally converts stored rows that include internal metadata to the final result.
    """

    rows: DataFrame
    table: KeyedTable
    apply: Callable[[DataFrame], object]
    present: Callable[[DataFrame], DataFrame] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        ``every`` is the trigger interval. If omitted, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}_progress")
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .start()
        )

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        stored_df = self.table.read()
        return self.present(stored_df) if self.present else stored_df

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(every).awaitTermination()
        return self.result()
