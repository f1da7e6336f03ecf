"""Reading the raw input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recflow.sources.schemas import RAW_SCHEMAS


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Every file of a table with its length and modification time, from whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    system = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {found.getPath().toString(): (found.getLen(), found.getModificationTime())
            for found in system.listStatus(table)}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema; Catalyst prunes unused columns."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))


def read_raw_stream(spark: SparkSession, data_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an unbounded source (new files are picked up as they land)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(raw_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)
