"""Structured Streaming jobs that keep a stored table up to date.

Readings can arrive months late, so there is no watermark and no row is ever dropped. Each job keeps its
checkpoint and its table in one folder. The table stores every micro-batch under its batch ID, so
replaying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadprint.functions.calendar import date_of
from loadprint.functions.columns import derive
from loadprint.operators.daily import DAY_KEY, DaySettings
from loadprint.operators.grid import dedup_keep_first
from loadprint.operators.quality import (
    QualityGate,
    flag_constant_days,
    evaluate_quality,
)
from loadprint.sources.batches import BatchTable, KeyedTable
from loadprint.sources.layouts import Layout, filter_quarantined_rows, filter_valid_rows
from loadprint.storage import materialize, scratch_tables
from loadprint.streaming.daily_table import DailyFeatureTable
from loadprint.streaming.footprint import (
    ADDRESS_COLUMNS,
    prefilter_by_keys,
    lookup_rows,
    with_period_and_bucket,
)


def read_landing_stream(
    spark: SparkSession, folder: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from the Parquet files anywhere under ``folder``, using the layout's declared schema."""
    reader = spark.readStream.schema(layout.schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


class TableStream(ABC):
    """Base class for streaming jobs that maintain a table in ``folder`` from raw rows in one ``layout``."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        self.spark = spark
        self.folder = folder
        self.layout = layout

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without a trigger ``interval``, it stops after processing all available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._transform(raw_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest completed batch."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        return self.layout.readings(raw_df)


class IngestStream(TableStream):
    """Appends decoded readings to ``readings`` and malformed rows to ``quarantine``."""

    def read(self) -> DataFrame:
        return self._table("readings").rows().drop("batch")

    def read_quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with file name and reason."""
        return self._table("quarantine").rows().drop("batch")

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        return self.layout.decode(raw_df)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            outputs = {
                "readings": filter_valid_rows(batch_df).select(
                    "seq", "file_name", "unique_id", "ts", "y"
                ),
                "quarantine": filter_quarantined_rows(batch_df),
            }
            for name, output_df in outputs.items():
                table = self._table(name)
                table.append(batch_id, output_df)
                table.compact()
        finally:
            batch_df.unpersist()

    def _table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}")


class FirstReadingsStream(TableStream):
    """Deduplicates readings by meter and timestamp, keeping the one with the lowest ``seq``.

    The table itself serves as the state, since a state store would have to hold a full copy of it.
    Each batch reads only the stored days it affects and is shuffled with them once, into the table's sort order.
    """

    def read(self) -> DataFrame:
        return self._table().read().drop("batch", *ADDRESS_COLUMNS)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        candidates = derive(
            with_period_and_bucket(batch_df, date_of("ts")).select(
                *table.keys, "y", "seq"
            ),
            is_new="true",
        )
        with scratch_tables(self.spark):
            if table.last_batch() >= 0:
                day_keys = materialize(
                    candidates.select(
                        "unique_id", date_of("ts").alias("date"), *ADDRESS_COLUMNS
                    ).distinct(),
                    "days",
                )
                stored_df = prefilter_by_keys(
                    derive(table.rows(), date=date_of("ts"), is_new="false"),
                    day_keys,
                    DAY_KEY,
                )
                candidates = candidates.union(
                    materialize(stored_df.select(*candidates.columns), "rivals")
                )
            # A redelivered reading has the same seq; break the tie in favour of the stored copy.
            deduplicated_df = dedup_keep_first(
                candidates.repartitionByRange(*table.keys),
                ADDRESS_COLUMNS,
                won="min(struct(seq, is_new))",
            )
            table.upsert(
                batch_id,
                deduplicated_df.filter("won.is_new").select(
                    "unique_id", "ts", "y", "seq", *ADDRESS_COLUMNS
                ),
            )

    def _table(self) -> KeyedTable:
        keys = [*ADDRESS_COLUMNS, "unique_id", "ts"]
        return KeyedTable(self.spark, f"{self.folder}/first_readings", keys, keys)


class QualityStream(TableStream):
    """Maintains each meter's quality metrics and quality gate result, which can change from pass to fail or back.

    Running counts are kept in Spark's state store, and the meters changed by a batch are upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        gate: QualityGate = QualityGate(),
    ) -> None:
        super().__init__(spark, folder, layout)
        self.gate = gate
        self._table = KeyedTable(spark, f"{folder}/quality_report", ["unique_id"])

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        return evaluate_quality(self.layout.readings(raw_df), self.gate)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != self._table.last_batch():
            self._table.upsert(batch_id, batch_df)
        else:
            # This batch is already committed, but the state store only advances if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()


class ConstantDayStream(TableStream):
    """Raises an alert for each day with only one distinct value so far, and retracts it when another arrives.

    Each day's min and max are kept in Spark's state store. Days that never had an alert are not written to the table.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        super().__init__(spark, folder, layout)
        # Include period and bucket in the keys so that filters on them are pushed down to the scan.
        keys = [*ADDRESS_COLUMNS, *DAY_KEY]
        self._table = KeyedTable(spark, f"{folder}/constant_days", keys, keys)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch", *ADDRESS_COLUMNS)

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            flag_constant_days(self.layout.readings(raw_df))
            .withColumn("removed", ~col("constant"))
            .drop("constant")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark):
            days = materialize(with_period_and_bucket(batch_df, col("date")), "days")
            changes, non_constant_days = days.filter("NOT removed"), days.filter(
                "removed"
            )
            if self._table.last_batch() >= 0:
                alerts_to_retract = lookup_rows(
                    self._table.read(), non_constant_days, DAY_KEY
                ).drop("batch")
                changes = changes.unionByName(
                    alerts_to_retract.withColumn("removed", lit(True))
                )
            self._table.upsert(batch_id, changes)


class DailyFeatureStream(TableStream):
    """Publishes daily features as days become complete, and updates or deletes them when late readings arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout, **day_settings
    ) -> None:
        super().__init__(spark, folder, layout)
        self._table = DailyFeatureTable(
            spark, folder, DaySettings(layout.step_minutes, **day_settings)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, batch_id)
