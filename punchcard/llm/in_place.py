"""Decisions about the rows of a stored table, brought to where the rows lie.

Spark knows the file and the row number of every row of a Parquet table. An
operator that decides about texts keeps these two numbers with its hashes instead
of the texts. Its decisions are then stored by file, and the task that reads a
piece of the texts reads the few decisions for its own rows: no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.sources.storage import new_table_path, stored

PLACE = ["file", "row"]
# Rows of the texts whose decisions share a folder, and those that a task holds at a time.
SHELF_ROWS = 500_000
WINDOW_ROWS = 500_000


def placed(docs: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of ``docs`` with the place of each row: file (a hash of its path)
    and row. Rows that are not those of stored Parquet files are stored first."""
    def place(df: DataFrame) -> DataFrame:
        at = df.metadataColumn("_metadata")
        return df.select(*(df[c] for c in columns), F.xxhash64(at["file_path"]).alias("file"), at["row_index"].alias("row"))
    try:
        return place(docs)
    except AnalysisException:
        return place(stored(docs.select(*columns), "rows"))


@dataclass
class Decisions:
    """Stored decisions, for use inside a pandas UDF over the columns file and row."""

    path: str
    shelves: int
    window: int = WINDOW_ROWS
    held: tuple[int, int, int] | None = None  # the file and the range of rows in memory
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    known: np.ndarray = field(default_factory=lambda: np.empty(0, object))

    def find(self, file: pd.Series, row: pd.Series) -> np.ndarray:
        """The decision about each row, or None."""
        out = np.full(len(row), None, object)
        for f in file.unique().tolist():
            mine = np.nonzero(file.to_numpy() == f)[0]
            r = row.to_numpy()[mine]
            if self.held is None or self.held[0] != f or r.min() < self.held[1] or r.max() >= self.held[2]:
                self._read(f, int(r.min()), int(max(r.min() + self.window, r.max() + 1)))
            i = np.searchsorted(self.rows, r)
            hit = i < len(self.rows)
            hit[hit] = self.rows[i[hit]] == r[hit]
            out[mine[hit]] = self.known[i[hit]]
        return out

    def _read(self, file: int, start: int, end: int) -> None:
        files, folder = fs.FileSystem.from_uri(f"{self.path}/shelf={file % self.shelves}")
        self.held, self.rows, self.known = (file, start, end), np.empty(0, np.int64), np.empty(0, object)
        if files.get_file_info(folder).type != fs.FileType.NotFound:
            found = pq.read_table(folder, columns=["row", "decision"], filesystem=files, partitioning=None, use_threads=False, pre_buffer=False,
                                  filters=[("file", "=", file), ("row", ">=", start), ("row", "<", end)]).sort_by("row")
            self.rows, self.known = found["row"].to_numpy(), found["decision"].to_numpy()


def store_decisions(decisions: DataFrame, rows: int) -> Decisions:
    """Store ``decisions`` (file, row, decision binary; one for each row at most) about
    a table of ``rows`` rows, sorted so that a task reads only those about its own rows."""
    shelves = rows // SHELF_ROWS + 1
    path = new_table_path(decisions.sparkSession, "decisions")
    (decisions.select(*PLACE, "decision", F.pmod("file", F.lit(shelves)).alias("shelf")).repartition("shelf").sortWithinPartitions("shelf", *PLACE)
     .write.option("parquet.block.size", 8 << 20).partitionBy("shelf").parquet(path))
    return Decisions(path, shelves, WINDOW_ROWS)
