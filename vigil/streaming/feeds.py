"""Structured Streaming jobs over file feeds that land continuously.

Every job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress and state in a checkpoint folder, and writes through
``foreachBatch`` into a sink partitioned by micro-batch id: a batch replayed
after a failure (written but not yet committed) overwrites its own partition
with the same rows, so nothing is lost or written twice, and no batch ever
reads the sink's whole history: its cost follows from the batch.
Jobs run with the ``availableNow`` trigger by default, which processes what
has landed in several batches and stops; pass ``processingTime`` for a
long-running job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.geo import haversine_m, valid_position
from vigil.operators.payloads import OK, ORDER_FIELDS, classify_orders
from vigil.session import stored
from vigil.sources.keyed import KeyedTable
from vigil.sources.writers import path_exists


def read_feed(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A file feed as a stream; ``files_per_batch`` bounds each micro-batch, None takes all that has landed."""
    feed = spark.readStream.schema(schema)
    if files_per_batch is not None:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    return feed.parquet(source)


def run_stream(writer, checkpoint: str, processing_time: str | None = None) -> None:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    query = w.start()
    query.awaitTermination()
    if processing_time is None and query.exception() is not None:
        raise query.exception()


BATCH_COLUMN = "_batch"


def write_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch as the partition ``_batch = batch_id`` of ``target``, replacing it."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(target)
    )


def read_sink(spark: SparkSession, target: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of a sink written by ``write_batch``, without the batch column.

    A sink that no batch has written a row to holds no file to take a schema
    from; with ``schema`` it reads as an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target).drop(BATCH_COLUMN, DAY_COLUMN)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


DAY_COLUMN = "_day"


def ingest_updates(spark: SparkSession, source: str, schema: T.StructType, target: str,
                   checkpoint: str, key: str = "event_id", received: str = "received_at", files_per_batch: int | None = 1,
                   processing_time: str | None = None) -> None:
    """Land an update feed in ``target``, one row per event id, partitioned by the day it was ``received``.

    Redelivered copies are equal rows, so a copy belongs to the day of the first
    delivery, however late it arrives. A batch looks its ids up among those
    landed for its own days and nowhere else, so no state is kept and the work
    does not grow with the history. Late events are kept.
    """

    landed_schema = T.StructType([*schema, T.StructField(DAY_COLUMN, T.DateType()), T.StructField(BATCH_COLUMN, T.LongType())])

    def write(batch: DataFrame, number: int) -> None:
        day = F.coalesce(F.to_date(received), F.lit("1970-01-01").cast("date"))
        rows = stored(batch.dropDuplicates([key]).withColumn(DAY_COLUMN, day), "landing")
        days = [r[0] for r in rows.select(DAY_COLUMN).distinct().collect()]
        if days and path_exists(spark, target, landed_schema):
            # What an earlier attempt at this batch has written is replaced.
            landed = spark.read.schema(landed_schema).parquet(target).where(
                F.col(DAY_COLUMN).isin(days) & (F.col(BATCH_COLUMN) != number)).select(key)
            rows = rows.join(stored(landed.join(rows.select(key), key, "left_semi"), "copies"), key, "left_anti")
        rows.select(*schema.names, DAY_COLUMN, F.lit(number).cast("long").alias(BATCH_COLUMN)).repartition(DAY_COLUMN).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN, BATCH_COLUMN).parquet(target)

    feed = read_feed(spark, source, schema, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(write), checkpoint, processing_time)


def land_payload_stream(spark: SparkSession, source: str, schema: T.StructType, orders: str,
                        quarantine: str, checkpoint: str, files_per_batch: int | None = 1,
                        processing_time: str | None = None) -> None:
    """Validate API responses as they land: ok ones to ``orders``, the rest to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        c = classify_orders(batch).persist()
        try:
            write_batch(c.where(F.col("class") == OK).select(
                "response_id", *ORDER_FIELDS, "endpoint", "requested_at"), orders, batch_id)
            write_batch(c.where(F.col("class") != OK).select(
                "response_id", "class", "status_code", "endpoint", "requested_at", "body"),
                quarantine, batch_id)
        finally:
            c.unpersist()

    feed = read_feed(spark, source, schema, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(write), checkpoint, processing_time)


def ping_accuracy_stream(spark: SparkSession, source: str, schema: T.StructType, truth: DataFrame,
                         violations: str, checkpoint: str, max_m: float = 100.0,
                         files_per_batch: int | None = 1, processing_time: str | None = None) -> None:
    """Check pings against verified positions as they stream in; flagged pings go to ``violations``."""
    t = truth.dropDuplicates(["driver_id", "observed_at"]).select(
        "driver_id", F.col("observed_at").alias("reported_at"),
        F.col("lat").alias("true_lat"), F.col("lon").alias("true_lon"),
    )
    feed = read_feed(spark, source, schema, files_per_batch)
    m = feed.join(t, ["driver_id", "reported_at"], "inner")
    valid = valid_position("lat", "lon")
    m = m.withColumn("_valid", valid).withColumn(
        "distance_m", F.when(F.col("_valid"), haversine_m("lat", "lon", "true_lat", "true_lon"))
    )
    flagged = m.where(~F.col("_valid") | (F.col("distance_m") > max_m)).select(
        "ping_id", "driver_id", "reported_at", "distance_m"
    )
    writer = flagged.writeStream.foreachBatch(lambda b, i: write_batch(b, violations, i))
    run_stream(writer, checkpoint, processing_time)


VIOLATIONS = "ping_id long, driver_id long, reported_at timestamp, distance_m double"
ALERT_SCHEMA = T.StructType([
    T.StructField("evaluation_id", T.LongType()),
    T.StructField("asset_key", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("severity", T.StringType()),
])
_LAST_RESULT = T.StructType([
    T.StructField("passed", T.BooleanType()),
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("evaluation_id", T.LongType()),
])


def _alert_transitions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per check: emit failing/recovered alerts, keeping only the last verdict as state."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["evaluated_at", "evaluation_id"])
    passed = rows["passed"].astype(bool)
    before = passed.shift(fill_value=bool(state.get[0]) if state.exists else True)  # a check starts out passing
    last = rows.iloc[-1]
    state.update((bool(passed.iloc[-1]), last["evaluated_at"], int(last["evaluation_id"])))
    alerts = rows.assign(alert=passed.map({True: "recovered", False: "failing"}))[passed != before]
    if len(alerts):
        yield alerts[[f.name for f in ALERT_SCHEMA.fields]]


def check_alerts_stream(spark: SparkSession, source: str, schema: T.StructType, alerts: str,
                        checkpoint: str, files_per_batch: int | None = 1,
                        processing_time: str | None = None) -> None:
    """Raise failing and recovered alerts as check results stream in (in evaluation order).

    State per (asset, check) is its last verdict only, kept by Spark's state
    store and restored from the checkpoint after a restart.
    """
    use_rocksdb_state(spark)
    feed = read_feed(spark, source, schema, files_per_batch).select(
        "evaluation_id", "asset_key", "check_name", "passed", "evaluated_at", "severity"
    )
    out = feed.groupBy("asset_key", "check_name").applyInPandasWithState(
        _alert_transitions, ALERT_SCHEMA, _LAST_RESULT, "append", GroupStateTimeout.NoTimeout
    )
    writer = out.writeStream.foreachBatch(lambda b, i: write_batch(b, alerts, i))
    run_stream(writer, checkpoint, processing_time)


def balance_stream(spark: SparkSession, ledger_source: str, ledger_schema: T.StructType,
                   chain_source: str, chain_schema: T.StructType, results: KeyedTable, checkpoint: str,
                   files_per_batch: int | None = 1, processing_time: str | None = None) -> None:
    """Keep ledger and chain net balances per (wallet, token) current in ``results``.

    Both feeds become signed flows; a streaming aggregate keeps the running
    totals in the state store. A trigger updates the rows of the wallets that it
    changed in ``results`` (see ``balance_table``), and no others.
    """
    use_rocksdb_state(spark)
    dec = "decimal(38,8)"
    zero = F.lit(0).cast(dec)
    led = read_feed(spark, ledger_source, ledger_schema, files_per_batch)
    ch = read_feed(spark, chain_source, chain_schema, files_per_batch)
    flows = (
        led.select(F.col("receiver").alias("wallet"), "symbol", F.col("amount").cast(dec).alias("l"),
                   zero.alias("c"))
        .unionByName(led.select(F.col("sender").alias("wallet"), "symbol",
                                (-F.col("amount")).cast(dec).alias("l"), zero.alias("c")))
        .unionByName(ch.select(F.col("to_address").alias("wallet"), "symbol", zero.alias("l"),
                               F.col("amount").cast(dec).alias("c")))
        .unionByName(ch.select(F.col("from_address").alias("wallet"), "symbol", zero.alias("l"),
                               (-F.col("amount")).cast(dec).alias("c")))
    )
    totals = flows.groupBy("wallet", "symbol").agg(
        F.sum("l").cast(dec).alias("ledger_net"), F.sum("c").cast(dec).alias("chain_net")
    )

    writer = totals.writeStream.outputMode("update").foreachBatch(lambda batch, _: results.update(batch))
    run_stream(writer, checkpoint, processing_time)


def balance_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The table at ``path`` with one row per wallet and token: its net balance in the ledger and on the chain."""
    schema = "wallet string, symbol string, ledger_net decimal(38,8), chain_net decimal(38,8)"
    return KeyedTable(spark, path, schema, ["wallet", "symbol"], buckets)


def mismatches(balances: DataFrame) -> DataFrame:
    """The rows of a balance table whose two sides differ, with the ``difference``."""
    narrow = [F.col(c).cast("decimal(37,8)") for c in ("ledger_net", "chain_net")]
    return balances.where("ledger_net <> chain_net").withColumn("difference", (narrow[0] - narrow[1]).cast("decimal(38,8)"))


# Reference SQL (DuckDB): the landed update feed is one row per event id.
LANDED_UPDATES_SQL = "SELECT DISTINCT * FROM materializations"
