"""Running daily net quantities of invoice lines as they arrive.

Lines are read with ``readStream`` and counted in ``foreachBatch`` by built-in functions.
A line's first version adds its quantity and one line to its series and day; a version
loaded later replaces the earlier one; replayed and older copies change nothing. So late
lines count whenever they arrive, and restatements never double count.

Two tables grow by one folder ``batch=<n>`` per batch: ``lines``, the versions that the
batch brought in with those they replace, and ``totals``, the new totals of the series
and days that it touched. A batch reads earlier batches only and overwrites its own
folders, so one that is repeated after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("series_id", LongType()),
        StructField("doc_no", StringType()),
        StructField("line_no", LongType()),
        StructField("doc_type", StringType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("sales_qty", DoubleType()),
        StructField("unit_price", DoubleType()),
        StructField("line_amount", DoubleType()),
        StructField("customer_ref", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

VERSION = "struct<loaded_at: timestamp_ntz, series_id: bigint, date: date, qty: double>"
LINES = f"line_id bigint, new {VERSION}, old {VERSION}"
TOTALS = "series_id bigint, date date, sales_qty double, n_lines bigint"
FILES = "path string, length bigint, changed_at timestamp, run int"


class BatchTable:
    """A table that grows by one folder per numbered batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")  # readable from the start

    def before(self, batch: int) -> DataFrame:
        return self.all().where(F.col("batch") < batch)

    def all(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch int").parquet(self.path)

    def put(self, rows: DataFrame, batch: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}")


def newest_totals(totals: DataFrame) -> DataFrame:
    """The last written total of each series and day."""
    last = totals.groupBy("series_id", "date").agg(F.max_by(F.struct("sales_qty", "n_lines"), "batch").alias("last"))
    return last.select("series_id", "date", "last.sales_qty", "last.n_lines")


def count_lines(arrived: DataFrame, batch: int, lines: BatchTable, totals: BatchTable) -> None:
    """Add a batch of invoice lines to both tables."""
    version = F.struct("loaded_at", "series_id", F.to_date("sold_at").alias("date"), F.coalesce("sales_qty", F.lit(0.0)).alias("qty"))
    new = arrived.groupBy("line_id").agg(F.max_by(version, "loaded_at").alias("new"))
    old = lines.before(batch).groupBy("line_id").agg(F.max_by("new", "new.loaded_at").alias("old"))
    later = F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at"))
    counted = lines.put(new.join(old, "line_id", "left").where(later).select("line_id", "new", "old"), batch)

    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v"))))
    changes = (
        counted.select(signed.alias("x"))
        .where("x.v IS NOT NULL")
        .groupBy(F.col("x.v.series_id").alias("series_id"), F.col("x.v.date").alias("date"))
        .agg(F.sum(F.col("x.sign") * F.col("x.v.qty")).alias("qty"), F.sum("x.sign").alias("n"))
    )
    known = newest_totals(totals.before(batch))
    same = changes["series_id"].eqNullSafe(known["series_id"]) & changes["date"].eqNullSafe(known["date"])
    merged = changes.join(known, same, "left").select(
        changes["series_id"],
        changes["date"],
        (F.coalesce("sales_qty", F.lit(0.0)) + F.col("qty")).alias("sales_qty"),
        (F.coalesce("n_lines", F.lit(0)) + F.col("n")).alias("n_lines"),
    )
    totals.put(merged, batch)


def current_folder(spark: SparkSession, source_dir: str, base: str, file_glob: str) -> str:
    """The folder under ``base`` for the tables and checkpoint of the files as they are.

    New files go on in the folder in use, and lines of removed files stay counted. Once a
    file that was read has changed, a new folder starts over from all files."""
    place = f"{base}/files"
    spark.createDataFrame([], FILES).write.mode("ignore").parquet(place)  # readable from the start
    known = spark.read.schema(FILES).parquet(place)
    now = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(source_dir)
    now = now.select("path", "length", F.col("modificationTime").alias("changed_at"))
    run = known.agg(F.max("run")).first()[0] or 0
    seen = known.where(F.col("run") == run).drop("run")
    same = now.join(seen, now.columns, "left_semi")
    if not now.join(seen, "path", "left_semi").exceptAll(same).isEmpty():
        run, seen = run + 1, seen.where(F.lit(False))
    now.join(seen, now.columns, "left_anti").withColumn("run", F.lit(run)).write.mode("append").parquet(place)
    return f"{base}/run={run}"


def run_lines_stream(spark: SparkSession, source_dir: str, base: str, file_glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Count every line in the Parquet files of ``source_dir`` whose names match
    ``file_glob``, going on from where the last call with the same ``base`` ended, and
    return the net quantity and number of lines per series and day."""
    folder = current_folder(spark, source_dir, base, file_glob)
    lines, totals = BatchTable(spark, f"{folder}/lines", LINES), BatchTable(spark, f"{folder}/totals", TOTALS)
    arriving = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )
    query = (
        arriving.writeStream.foreachBatch(lambda arrived, batch: count_lines(arrived, batch, lines, totals))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return newest_totals(totals.all()).where("n_lines > 0")
