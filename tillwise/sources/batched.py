"""Parquet tables with atomic, exactly-once batch writes.

Each batch is written to a new folder and committed by creating an empty marker file. Readers see
only committed folders, so an interrupted write never exposes a partial batch. Files are immutable
and never deleted. A table supports only one writer at a time.

A run is a sequence of consecutive folders with the same batch count. Once a run has ``merge_every``
folders, the next write compacts them into a new one. Commit markers are grouped by run. As a
result, the number of markers listed, the number of folders read and the write amplification all
grow logarithmically with the number of batches.
"""

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from tillwise.sources.workspace import create_marker, list_names


class _Folder(NamedTuple):
    """A data folder containing the batches with commit sequence numbers in ``[start, end)``.

    ``run`` is the ``start`` of the first folder in its run of folders with the same batch count.
    """

    run: int
    start: int
    end: int
    label: str
    nonce: str

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        *sequence_numbers, label, nonce = name.split("_")
        return cls(*map(int, sequence_numbers), label, nonce)

    @classmethod
    def after(
        cls, preceding: Sequence["_Folder"], batches: int, label: str
    ) -> "_Folder":
        """Return a new folder that follows ``preceding`` and spans the given number of batches."""
        start = preceding[-1].end if preceding else 0
        run = (
            preceding[-1].run
            if preceding and preceding[-1].start == start - batches
            else start
        )
        return cls(run, start, start + batches, label, uuid.uuid4().hex)

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


class _BatchedTable:
    def __init__(self, spark: SparkSession, location: str, merge_every: int = 16):
        if merge_every < 2:
            raise ValueError("It takes at least two folders to merge")
        self.spark = spark
        self.location = location
        self.merge_every = merge_every
        self._schema = None

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._cover())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return self._find(batch_id) is not None

    def _listed(self, path: str) -> list[_Folder]:
        return [
            _Folder.parse(name)
            for name in list_names(self.spark, f"{self.location}/{path}")
        ]

    def _find(self, batch_id: int) -> _Folder | None:
        """Return the folder of the batch's committed write attempt, or None if there is none."""
        attempts = self._listed(f"attempts/{batch_id}")
        return next(
            (f for f in attempts if f in self._listed(f"commits/{f.run}")), None
        )

    def _cover(self, end: float = math.inf) -> list[_Folder]:
        """Return the fewest disjoint folders covering sequence range ``[0, end)``, oldest first."""
        selected, next_start = [], 0
        while run := [f for f in self._listed(f"commits/{next_start}") if f.end <= end]:
            for folder in sorted(run, key=lambda f: (f.start, -f.end)):
                if folder.start == next_start:
                    selected.append(folder)
                    next_start = folder.end
        return selected

    def _store(self, rows: DataFrame, batch_id: int) -> _Folder:
        """Write a batch idempotently, compacting any full runs first, and return its folder."""
        if committed := self._find(batch_id):
            return committed
        folders = self._cover()
        while (
            len(last_run := [f for f in folders if f.run == folders[-1].run])
            >= self.merge_every
        ):
            del folders[-len(last_run) :]
            folders.append(
                _Folder.after(folders, last_run[-1].end - last_run[0].start, "merged")
            )
            self._write(self._combine(last_run), folders[-1])
        folder = _Folder.after(folders, 1, f"batch{batch_id}")
        create_marker(self.spark, f"{self.location}/attempts/{batch_id}/{folder.name}")
        self._write(rows.withColumn("_place", lit(folder.start)), folder)
        return folder

    def _write(self, rows: DataFrame, folder: _Folder) -> None:
        rows.write.parquet(f"{self.location}/data/{folder.name}")
        create_marker(self.spark, f"{self.location}/commits/{folder.run}/{folder.name}")
        self._schema = rows.schema

    def _combine(self, folders: Sequence[_Folder]) -> DataFrame:
        """Read the given folders into a single DataFrame."""
        if not folders:
            raise LookupError(f"No batch has been stored in {self.location} yet")
        paths = [f"{self.location}/data/{folder.name}" for folder in folders]
        return self.spark.read.load(paths, format="parquet", schema=self._schema)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._combine(self._cover()).drop("_place")

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Return the snapshot preceding a committed batch, or None if it was the first batch."""
        if not (batch_folder := self._find(batch_id)):
            raise LookupError(
                f"Batch {batch_id} has not been stored in {self.location}"
            )
        preceding = self._cover(batch_folder.start)
        return self._combine(preceding).drop("_place") if preceding else None


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        return self._combine([self._store(rows, batch_id)]).drop("_place")


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one current row per key, using null-safe key matching.

    Each batch writes only changed rows. Filters on key columns are pushed down to the file scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        merge_every: int = 16,
    ):
        super().__init__(spark, location, merge_every)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless the batch is already committed."""
        self._store(rows, batch_id)

    def versions(self) -> DataFrame:
        """Return current and some superseded rows, avoiding the shuffle in :meth:`read`."""
        return super()._combine(self._cover()).drop("_place")

    def _combine(self, folders: Sequence[_Folder]) -> DataFrame:
        versions = super()._combine(folders)
        if len(folders) == 1:
            return versions
        value_columns = [name for name in versions.columns if name not in self.keys]
        latest_values = [max_by(name, "_place").alias(name) for name in value_columns]
        return versions.groupBy(self.keys).agg(*latest_values).select(versions.columns)

    def _write(self, rows: DataFrame, folder: _Folder) -> None:
        # Compacted folders span many keys, so sort them to allow data skipping by key range.
        super()._write(
            rows.sort(self.keys) if folder.end - folder.start > 1 else rows, folder
        )
