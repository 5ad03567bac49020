"""Incremental cleaning and running reports with Structured Streaming.

The pipeline has two layers, each a streaming query with its own checkpoint:

1. ``clean_lines_stream``: raw lines -> cleaning rules -> de-duplication over
   the whole stream (Spark's streaming ``dropDuplicates`` keeps every key
   seen so far in the state store, so repeats inside an upload and invoices
   re-sent in a later upload are both removed, and a late row is never
   dropped: there is no watermark) -> the clean lines table, written with
   the exactly-once Parquet file sink.
2. Report streams read the clean lines table as a stream (the file sink's
   log lists exactly the committed files) and keep their result current:
   daily revenue, revenue per country, the headline KPIs and the RFM table.
   Aggregate state lives in the state store; each micro-batch writes the
   report as a new version of a small table, named by the batch id, so a
   batch re-run after a failure rewrites the same version and no row is
   counted twice.

Every query runs with ``trigger(availableNow=True)``: it consumes what has
landed, commits, and stops. Rerunning with the same folders resumes from the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import comparison_keys, finish_lines
from ..schema import CLEAN_LINES_SCHEMA, RAW_LINES_SCHEMA
from ..session import file_system

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state in RocksDB (off-heap, spills to disk) unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def landed_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines as a stream over landed Parquet files.

    ``source`` is a folder that uploads land in, or a single landed Parquet
    file (streamed through a glob that matches only that file). With
    ``max_files_per_trigger`` each micro-batch takes at most that many new
    files, oldest first.
    """
    fs, jpath = file_system(spark, source)
    path = source
    if fs.isFile(jpath):
        parent, name = source.rstrip("/").rsplit("/", 1)
        path = f"{parent}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*RAW_LINES_SCHEMA.names)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class VersionedTable:
    """A small result table kept as one Parquet version per micro-batch.

    Version ``n`` is written by batch ``n`` only (overwriting a partial
    attempt), and a reader takes the highest complete version. Of the versions
    that one run writes, the last two stay: a batch that is run again needs the
    one before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written: list[int] = []

    def _versions(self):
        fs, jpath = file_system(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self, before: int | None = None):
        versions = [v for v in self._versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None, schema=None):
        version = self.latest(before)
        if version is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/v={version:012d}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version:012d}")
        self.written.append(version)
        while len(self.written) > 2:
            fs, old = file_system(self.spark, f"{self.path}/v={self.written.pop(0):012d}")
            fs.delete(old, True)


def clean_lines_stream(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Append the clean lines of a raw-lines stream to ``table``; return the table.

    Repeats are removed across the whole stream. Restarting with the same
    ``checkpoint`` resumes after the last committed batch: the file sink
    commits each batch's files atomically, so no row is lost or written twice.
    """
    _use_rocksdb_state(spark)
    clean = finish_lines(comparison_keys(raw).dropDuplicates())
    _run(clean.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return spark.read.schema(CLEAN_LINES_SCHEMA).parquet(table)


def clean_lines_as_stream(spark: SparkSession, table: str) -> DataFrame:
    """The clean lines table (written by ``clean_lines_stream``) read as a stream."""
    return spark.readStream.schema(CLEAN_LINES_SCHEMA).parquet(table)


def _complete_report(spark: SparkSession, result: DataFrame, out: str, checkpoint: str) -> DataFrame:
    table = VersionedTable(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(result.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    current = table.read()
    return current if current is not None else spark.createDataFrame([], result.schema)


def daily_sales_stream(spark: SparkSession, clean: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Net revenue per invoice date with dated lines, kept current; late lines update their date."""
    daily = (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("ds"))
        .agg(F.sum("total_sales").alias("y"))
        .select("ds", F.col("y").cast("double").alias("y"))
    )
    return _complete_report(spark, daily, out, checkpoint)


def country_revenue_stream(spark: SparkSession, clean: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Net revenue per country exactly as stored, kept current; every country, not a top-k."""
    by_country = (
        clean.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("total_sales").alias("total_sales"))
        .select("country", F.col("total_sales").cast("double").alias("total_sales"))
    )
    return _complete_report(spark, by_country, out, checkpoint)


def kpi_summary_stream(spark: SparkSession, clean: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Headline KPIs kept current, with exact distinct customer and invoice counts.

    Streaming aggregation has no exact distinct count, so the distinct keys
    are de-duplicated in the state store, and the counts are sums over the
    survivors. First only one line of each customer and invoice is kept: that leaves
    few rows, and spreads a customer with a tenth of all lines over the tasks by
    invoice. Each pair then gives a tagged key for its customer and one for its
    invoice, which survive only the first time they are seen.
    """
    _use_rocksdb_state(spark)
    amount, ts = CLEAN_LINES_SCHEMA["total_sales"].dataType, "timestamp_ntz"
    lines = clean.select(F.lit("line").alias("kind"), F.col("total_sales").alias("amount"), F.col("invoice_date").alias("ts"))
    pairs = clean.select("customer_id", "invoice_no").dropDuplicates()
    tagged = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for kind, c in (("customer", "customer_id"), ("invoice", "invoice_no"))]
    keys = (
        pairs.select(F.explode(F.array(*tagged)).alias("r"))
        .select("r.*")
        .dropDuplicates()
        .select("kind", F.lit(None).cast(amount).alias("amount"), F.lit(None).cast(ts).alias("ts"))
    )
    kpis = lines.unionByName(keys).groupBy().agg(
        F.sum("amount").cast("double").alias("total_revenue"),
        F.count_if(F.col("kind") == "customer").cast("bigint").alias("unique_customers"),
        F.count_if(F.col("kind") == "invoice").cast("bigint").alias("total_orders"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
    )
    return _complete_report(spark, kpis, out, checkpoint)


RFM_STATE_SCHEMA = "customer_id string, frequency bigint, net_spend decimal(38,7), last_date timestamp_ntz"
ANCHOR_SCHEMA = "last_date timestamp_ntz"


def rfm_upsert(spark: SparkSession, clean: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the RFM customer table current by merging each micro-batch by customer_id.

    Running per-customer totals (distinct invoices, net spend, latest invoice
    time) live in the state store; invoice pairs are de-duplicated there too,
    so a customer holding many invoices is spread over many state keys. Each
    batch emits only the customers it changed; they are merged into the
    stored customer table (inserted, replaced, or removed when net spend is
    no longer positive), the anchor moves to the latest time seen, and the
    RFM table is derived from the stored table and the anchor.
    """
    _use_rocksdb_state(spark)
    pairs = (
        clean.select("customer_id", "invoice_no")
        .dropDuplicates()
        .select(
            "customer_id",
            F.lit(1).alias("new_invoice"),
            F.lit(None).cast(CLEAN_LINES_SCHEMA["total_sales"].dataType).alias("amount"),
            F.lit(None).cast("timestamp_ntz").alias("ts"),
        )
    )
    spend = clean.select(
        "customer_id",
        F.lit(0).alias("new_invoice"),
        F.col("total_sales").alias("amount"),
        F.col("invoice_date").alias("ts"),
    )
    totals = pairs.unionByName(spend).groupBy("customer_id").agg(
        F.sum("new_invoice").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,7)").alias("net_spend"),
        F.max("ts").alias("last_date"),
    )
    customers = VersionedTable(spark, f"{out}/customers")
    anchors = VersionedTable(spark, f"{out}/anchor")

    def merge(updates: DataFrame, batch_id: int) -> None:
        stored = customers.read(before=batch_id, schema=RFM_STATE_SCHEMA)
        kept = updates.where(F.col("net_spend") > 0)
        if stored is not None:
            kept = stored.join(updates.select("customer_id"), "customer_id", "left_anti").unionByName(kept)
        previous = anchors.read(before=batch_id, schema=ANCHOR_SCHEMA)
        anchor = updates.agg(F.max("last_date").alias("last_date"))
        if previous is not None:
            anchor = anchor.unionByName(previous).agg(F.max("last_date").alias("last_date"))
        customers.write(kept.select("customer_id", "frequency", "net_spend", "last_date"), batch_id)
        anchors.write(anchor.coalesce(1), batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return rfm_from_store(spark, out)


def rfm_from_store(spark: SparkSession, out: str) -> DataFrame:
    """The RFM table served from the stored customer table and anchor."""
    stored = VersionedTable(spark, f"{out}/customers").read(schema=RFM_STATE_SCHEMA)
    anchor = VersionedTable(spark, f"{out}/anchor").read(schema=ANCHOR_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], "customer_id string, recency bigint, frequency bigint, monetary double")
    anchor = anchor.agg(F.max("last_date") + F.expr("INTERVAL 1 DAY")).scalar()
    recency = F.extract(F.lit("DAY"), anchor - F.col("last_date"))
    return stored.select(
        "customer_id",
        F.coalesce(recency, F.lit(0)).cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("net_spend").cast("double").alias("monetary"),
    )
