"""Tables that a stream writes batch by batch and can always continue after a stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.session import complete_outputs, path_exists


class BatchTable:
    """A table under ``path`` with one folder per batch, folded into snapshots now and then.

    A batch that is processed again after a stop replaces its own folder. Only folders that
    were written to the end count, so a write that was cut off leaves nothing behind.

    With ``fold`` a snapshot holds everything up to its batch, folded into few rows. Without, it
    holds the batches since the snapshot before, in fewer files, and all snapshots are
    read. ``sort_by`` orders the rows of each file, so that readers can skip files by value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: str | None = None,
    ):
        self.spark, self.path, self.schema, self.fold, self.sort_by = spark, path, schema, fold, sort_by

    def _save(self, df: DataFrame, path: str) -> None:
        ordered = df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        ordered.write.mode("overwrite").parquet(path)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            fields = StructType.fromDDL(self.schema).fields
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch in place of any that an earlier try has left."""
        self._save(df, f"{self.path}/batch-{batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The rows stored for one batch."""
        return self._load([f"{self.path}/batch-{batch_id}"])

    def _snapshots(self) -> list[int]:
        """The batches that complete snapshots run through, in order."""
        return sorted(int(name.removeprefix("through-")) for name in complete_outputs(self.spark, self.path, "through-*"))

    def _batches_after(self, last: int) -> list[str]:
        """The folders of complete batches after ``last``; batch numbers have no gaps."""
        found = []
        while path_exists(self.spark, f"{self.path}/batch-{last + 1}/_SUCCESS"):
            last += 1
            found.append(f"{self.path}/batch-{last}")
        return found

    def read(self, without: int | None = None) -> DataFrame:
        """All rows as they stand: snapshots and the batches since.

        The folder of batch ``without`` is left out, so that it can be written from what is read.
        """
        snapshots = self._snapshots()
        used = snapshots[-1:] if self.fold else snapshots
        since = [p for p in self._batches_after(max(snapshots, default=-1)) if p != f"{self.path}/batch-{without}"]
        return self._load([f"{self.path}/through-{n}" for n in used] + since)

    def compact(self, through: int) -> None:
        """Write a snapshot of the batches up to ``through``, unless a complete one is there."""
        snapshots = self._snapshots()
        last = max(snapshots, default=-1)
        if last >= through:
            return
        paths = self._batches_after(last)[: through - last]
        if self.fold:
            paths += [f"{self.path}/through-{n}" for n in snapshots[-1:]]
        rows = self._load(paths)
        self._save(self.fold(rows) if self.fold else rows, f"{self.path}/through-{through}")
