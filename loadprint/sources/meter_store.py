"""Storage that persists the daily job's completed meters between runs.

Each run appends a ``run_no=<n>`` folder and never modifies earlier ones. These folders are the only
record of which meters are complete. Only one run may write to a store at a time.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from loadprint.functions.columns import derive
from loadprint.sources.feature_files import (
    TASK_COMMIT_OPTIONS,
    read_feature_files,
    write_feature_files,
)
from loadprint.storage import glob_paths


class MeterStore(ABC):
    """An append-only store of daily features in ``folder``, written per meter across numbered runs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def last_run(self) -> int:
        """Return the number of the latest run that started writing, or 0 if there is none."""
        run_paths = glob_paths(self.spark, f"{self.folder}/run_no=*")
        return max((int(path.rpartition("=")[2]) for path in run_paths), default=0)

    def add(self, features: DataFrame) -> int:
        """Append the complete daily features of additional meters as a new run and return the run number."""
        run = self.last_run() + 1
        self._write(features, f"{self.folder}/run_no={run}")
        return run

    @abstractmethod
    def read(self, schema: StructType, run: int | None = None) -> DataFrame:
        """Read the committed rows of one run or all runs, with ``row_index`` (0-based, by date) and ``run_no``."""

    @abstractmethod
    def _write(self, features: DataFrame, run_folder: str) -> None: ...


class CsvMeterStore(MeterStore):
    """Stores one CSV file per meter, so meters can be shared individually. Truncated files are ignored."""

    def read(self, schema: StructType, run: int | None = None) -> DataFrame:
        folder = self.folder if run is None else f"{self.folder}/run_no={run}"
        df = read_feature_files(self.spark, folder, schema, skip_damaged=True)
        run_no = substring_index(substring_index("path", "/run_no=", -1), "/", 1).cast(
            "int"
        )
        return derive(df, run_no=run_no).drop("path")

    def _write(self, features: DataFrame, run_folder: str) -> None:
        write_feature_files(features, run_folder)


class ParquetMeterStore(MeterStore):
    """Stores many meters per Parquet file, for fleets too large for one file per meter.

    A meter is never split across files, and a file becomes visible only once it is fully written.
    """

    def read(self, schema: StructType, run: int | None = None) -> DataFrame:
        stored_schema = (
            StructType(list(schema)).add("row_index", "long").add("run_no", "integer")
        )
        df = self.spark.read.schema(stored_schema).parquet(self.folder)
        return df if run is None else df.filter(col("run_no") == run)

    def _write(self, features: DataFrame, run_folder: str) -> None:
        numbered = derive(
            features,
            row_index="bigint(row_number() OVER (PARTITION BY unique_id ORDER BY date)) - 1",
        )
        numbered.write.options(**TASK_COMMIT_OPTIONS).parquet(run_folder)


METER_STORES = {"csv": CsvMeterStore, "parquet": ParquetMeterStore}
