"""Keep one cleaned orders table current while export workbooks arrive.

Each micro-batch of files is decoded on the executors. Its distinct order rows and its
unreadable files are stored in tables of their own (``BatchTable``), so the stream can be
stopped anywhere. Rows repeated in files of different batches are dropped when the
cleaned table is read, together with everything else that depends on all files, such as the mean
that fills missing amounts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.dates import parse_order_time
from basketlens.operators.dedup import distinct_rows
from basketlens.plans import cleaning
from basketlens.schemas import RAW_TYPES, REQUIRED_COLUMNS
from basketlens.sources import workbooks as wb
from basketlens.streaming.batches import BatchTable

FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"
_COLUMNS = {c: RAW_TYPES["orders"][c] for c in REQUIRED_COLUMNS["orders"]}
_ROW_SCHEMA = ", ".join(f"{c} {t.simpleString()}" for c, t in _COLUMNS.items()) + ", moment timestamp_ntz"


class ExportStream:
    """State of the export stream under ``root`` and the current tables over it."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = None):
        self.compact_every = compact_every
        self.rows = BatchTable(spark, f"{root.rstrip('/')}/rows", _ROW_SCHEMA)
        self.unreadable = BatchTable(spark, f"{root.rstrip('/')}/unreadable", "file_name string, error string")

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        """Decode a batch of ``files(file_name, content)`` and store what it holds (idempotent per id)."""
        decoded = wb.decode_workbooks(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = wb.sheet_table(decoded, "orders", _COLUMNS, date_cells="order_date")
            self.rows.write(distinct_rows(rows), batch_id)
            self.unreadable.write(wb.workbook_errors(decoded), batch_id)
        finally:
            decoded.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.rows.compact(batch_id)
            self.unreadable.compact(batch_id)

    def clean_orders(self) -> DataFrame:
        """The cleaned orders of all files so far, rows equal in every column once.

        A real date cell is a valid order time, and equals no text.
        """
        order_time = F.coalesce("moment", parse_order_time("order_date"))
        return cleaning.order_rules(distinct_rows(self.rows.read()), order_time=order_time).kept().drop("moment")

    def errors(self) -> DataFrame:
        """(file_name, error) of every file so far that does not open as a workbook."""
        return self.unreadable.read()


def start_export_stream(
    spark: SparkSession, files: DataFrame, state_root: str, checkpoint: str, compact_every: int | None = 100
) -> StreamingQuery:
    """Load all files that have arrived in the stream ``files(file_name, content)``, then stop.

    Started again with the same state and checkpoint it goes on with the files since. For
    workbooks in a folder, ``files`` is ``spark.readStream.format("binaryFile")`` with ``path`` as
    ``file_name``.
    """
    state = ExportStream(spark, state_root, compact_every)
    writer = files.writeStream.foreachBatch(state.process_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
