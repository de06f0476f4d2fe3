"""A dated history of records, kept up to date by loading full exports in turn.

The history holds one *version* for each longest run of successive exports in
which a record stayed present and unchanged.  A load compares the export with the
versions that are still open and writes only what differs: versions that begin,
and versions that end.  Unchanged records cost no storage.

Nothing stored is ever changed in place.  A load first appends its differences
under a run number of its own, then commits them by appending one row that names
the run.  Readers see committed runs only, so a load that stops half way leaves
the history as it was, and can simply be repeated.  If an export date is loaded
again, its last committed run counts: a repeated export changes nothing, and a
corrected one replaces the first.

One loader at a time may write a history; any number may read it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.sources.warehouse import ParquetWarehouse

_COMMITS = "number bigint, export_date date, run string, compacted boolean"


@dataclass
class HistoryTable:
    """The history ``name`` in a warehouse; ``key`` is the column that identifies a record."""

    warehouse: ParquetWarehouse
    name: str
    key: str

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    @property
    def _commits(self) -> str:
        return f"{self.name}_commits"

    def _committed(self, spark: SparkSession) -> list:
        """The runs that count, by export date: the last compaction and the last run of each later date."""
        if not self.warehouse.exists(spark, self._commits):
            return []
        rows = self.warehouse.read(spark, self._commits).collect()  # one short row per load
        runs: dict[date, Row] = {}
        for row in sorted(rows, key=lambda r: r.number):
            if row.compacted:
                runs = {day: r for day, r in runs.items() if day > row.export_date}
            runs[row.export_date] = row
        return [runs[day] for day in sorted(runs)]

    def _stored(self, spark: SparkSession, runs: list) -> DataFrame:
        """The differences of these runs: ``valid_from``, ``valid_to``, the key and, where a version begins, the ``record``."""
        changes = self.warehouse.read(spark, self._changes)
        return changes.where(F.col("run").isin([r.run for r in runs])).drop("run")

    def _append(self, changes: DataFrame, export_date: date, runs: list, compacted: bool = False) -> None:
        """Store the differences, then commit them with one row in one file: it is there or not, never in part."""
        run = uuid4().hex
        self.warehouse.append(changes.withColumn("run", F.lit(run)), self._changes)
        number = 1 + max((r.number for r in runs), default=0)
        commit = changes.sparkSession.createDataFrame([(number, export_date, run, compacted)], _COMMITS)
        self.warehouse.append(commit.coalesce(1), self._commits)

    def load(self, export: DataFrame, export_date: date) -> None:
        """Bring the history up to ``export_date`` with that day's full export.

        Equal records count once.  Of different records with one key the smallest
        counts, compared in column order with nulls first.  Records without a key
        are left out.  Exports must come in order of date; only the latest can be
        loaded again.

        Stored versions and exported records meet in one grouping by key, which
        each map task reduces to one row per key before the shuffle.
        """
        spark = export.sparkSession
        runs = self._committed(spark)
        if runs and export_date < runs[-1].export_date:
            raise ValueError(f"{self.name} already holds the export of {runs[-1].export_date}, {export_date} is earlier")
        if runs and export_date == runs[-1].export_date and runs[-1].compacted:
            raise ValueError(f"the export of {export_date} is compacted and cannot be loaded again")
        before = [r for r in runs if r.export_date < export_date]

        record = F.struct(*[F.col(f"`{c}`") for c in export.columns])
        key = F.col(f"`{self.key}`")
        now = export.where(key.isNotNull()).select(key.alias("key"), record.alias("now"))
        if before:
            stored = self._stored(spark, before).select(
                "key",
                F.when(F.col("record").isNotNull(), F.struct("valid_from", "record")).alias("last"),
                F.when(F.col("valid_to").isNotNull(), F.col("valid_from")).alias("ended"),
            )
            now = now.unionByName(stored, allowMissingColumns=True)
        else:
            version = now.select(F.struct(F.lit(export_date).alias("valid_from"), F.col("now").alias("record")).alias("v"))
            empty = F.lit(None).cast(version.schema["v"].dataType)
            now = now.withColumns({"last": empty, "ended": F.lit(None).cast("date")})
        states = now.groupBy("key").agg(F.min("now").alias("now"), F.max("last").alias("last"), F.max("ended").alias("ended"))

        day = F.lit(export_date)
        open_before = F.col("last").isNotNull() & ~F.col("last.valid_from").eqNullSafe(F.col("ended"))
        same = open_before & F.col("now").eqNullSafe(F.col("last.record"))
        none, no_record = F.lit(None).cast("date"), F.lit(None).cast(states.schema["now"].dataType)

        def change(valid_from, valid_to, value):
            return F.struct(valid_from.alias("valid_from"), valid_to.alias("valid_to"), value.alias("record"))

        ends = F.when(open_before, change(F.col("last.valid_from"), day, no_record))
        begins = F.when(F.col("now").isNotNull(), change(day, none, F.col("now")))
        changes = states.where(~same).select("key", F.explode(F.array_compact(F.array(ends, begins))).alias("c"))
        self._append(changes.select("key", "c.*"), export_date, runs)

    def versions(self, spark: SparkSession) -> DataFrame:
        """All versions: the record's columns, ``valid_from`` and ``valid_to`` (null while it is open).

        ``valid_to`` is the date of the first export without the version.
        """
        return self._versions(self._stored(spark, self._committed(spark))).select("record.*", "valid_from", "valid_to")

    @staticmethod
    def _versions(changes: DataFrame) -> DataFrame:
        return changes.groupBy("key", "valid_from").agg(
            F.max("valid_to").alias("valid_to"), F.max("record").alias("record")
        )

    def compact(self, spark: SparkSession) -> None:
        """Write all versions before the latest export anew, as one run.

        Loads and readers then need only that run and the latest one.  The runs it
        replaces are no longer read; remove their files with your store's own tools
        when no reader can be using them.
        """
        runs = self._committed(spark)
        before = runs[:-1]
        if len(before) > 1:
            self._append(self._versions(self._stored(spark, before)), before[-1].export_date, runs, compacted=True)
