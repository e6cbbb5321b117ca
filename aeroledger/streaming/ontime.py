"""Structured Streaming jobs over the on-time feed.

Monthly on-time files are read as a file stream under the fixed text schema.
Progress lives in the query checkpoint, so a stopped job restarts where it
left off: no file is read twice and none is skipped.

* ``stream_clean_ontime`` cleans each row exactly as the batch job does and
  appends it to a staging table through the exactly-once file sink.
* ``stream_daily_airport_delays`` keeps per (origin airport, flight date)
  running counts in the state store and merges updated rows into a table. There is deliberately no watermark: a row arriving weeks late in a
  later month's file still counts toward its own date, and the state stays
  bounded by airports x calendar days rather than by rows.
* ``stream_aircraft_positions`` merges each batch into a table of the latest
  flight of every aircraft; late rows never replace a later flight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions.measures import MEAN, ratio
from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.schemas import ONTIME_RAW_SCHEMA
from aeroledger.sources.tables import AlternatingTable


BATCH_BYTES = 512 << 20


def read_ontime_stream(spark: SparkSession, source: str, files: str = "*", bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """On-time rows arriving as Parquet files in the folder ``source``, or in what a glob there matches.

    ``files`` is a glob on file names that selects the feed's files in a
    shared landing folder. Files that have arrived are read together, as many as
    ``bytes_per_batch`` allows but at least one: each micro-batch has fixed costs,
    so a backlog of many small files takes few of them.
    """
    return (
        spark.readStream.schema(ONTIME_RAW_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("pathGlobFilter", files)
        # A file may land long after its date; by default Spark skips those over a week older than the newest.
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


def stream_clean_ontime(
    spark: SparkSession, source: str, target: str, checkpoint: str, files: str = "*", run_once: bool = True
):
    """Append cleaned staging rows from every new file under ``source`` to ``target``.

    With ``run_once`` the query processes what has arrived and stops
    (``availableNow``); otherwise it keeps running and returns the query.
    """
    cleaned = clean_ontime_rows(read_ontime_stream(spark, source, files))
    writer = cleaned.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if run_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def daily_airport_counts(staging: DataFrame) -> DataFrame:
    """Running per-airport, per-day counters (streaming or batch)."""
    return (
        staging.filter(F.col("origin_airport").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("origin_airport", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled")).alias("cancelled_flights"),
            F.count_if(F.col("is_arrival_delayed_15")).alias("late_arrivals"),
            F.sum("arrival_delay").alias("delay_sum"),
            F.count("arrival_delay").alias("delay_reports"),
        )
    )


def daily_airport_delays(counts: DataFrame) -> DataFrame:
    """Final daily rows from the running counters."""
    return counts.select(
        "origin_airport",
        "flight_date",
        "flights",
        "cancelled_flights",
        "late_arrivals",
        ratio(F.col("delay_sum"), F.col("delay_reports"), out=MEAN).alias("average_arrival_delay"),
    )


def upsert_by_key(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``updates`` replacing those of equal key."""
    if current is None:
        return updates
    return current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def _update_by_batch(rows: DataFrame, mode: str, merge: Callable[[DataFrame, int], None], checkpoint: str, run_once: bool):
    writer = rows.writeStream.outputMode(mode).foreachBatch(merge).option("checkpointLocation", checkpoint)
    if run_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def stream_daily_airport_delays(
    spark: SparkSession, source: str, target: str, checkpoint: str, files: str = "*", run_once: bool = True
):
    """Maintain daily airport rows in ``target`` from the on-time stream."""
    table = AlternatingTable(spark, target)
    counts = daily_airport_counts(clean_ontime_rows(read_ontime_stream(spark, source, files)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the merge reads it twice, and each computation would update the state again
        table.update(batch_id, lambda current: upsert_by_key(current, batch, ["origin_airport", "flight_date"]))
        batch.unpersist()

    return _update_by_batch(counts, "update", merge, checkpoint, run_once)


def headed_flights(staging: DataFrame) -> DataFrame:
    """What tells where an aircraft was headed, for each flight that wasn't cancelled; parts may be NULL."""
    return staging.where("not cancelled").select(
        "tail_number", "flight_date", "scheduled_departure_time", F.col("destination_airport").alias("airport"), "diverted"
    )


def latest_positions(flights: DataFrame) -> DataFrame:
    """The latest flight of each aircraft; flights with a missing part don't count.

    It is a maximum, so neither the order of the rows nor repeats matter. Date and time
    are compared as one whole number first, for each airport that an aircraft was headed
    to: such maxima need no sorting of the flights, and few rows are left to compare in full.
    """
    moment = F.unix_date("flight_date").cast("long") * F.lit(1 << 32) + F.col("scheduled_departure_time")
    day = F.shiftright(F.col("moment") + F.lit(1 << 31), 32).cast("int")
    per_airport = flights.groupBy("tail_number", "airport", "diverted").agg(F.max(moment).alias("moment")).dropna()
    flight = F.struct("moment", "airport", (~F.col("diverted")).alias("landed"))
    latest = per_airport.groupBy("tail_number").agg(F.max(flight).alias("latest")).select("tail_number", "latest.*")
    return latest.select(
        "tail_number",
        F.date_from_unix_date(day).alias("flight_date"),
        (F.col("moment") - day.cast("long") * F.lit(1 << 32)).cast("int").alias("scheduled_departure_time"),
        "airport",
        (~F.col("landed")).alias("diverted"),
    )


def stream_aircraft_positions(
    spark: SparkSession, source: str, target: str, checkpoint: str, files: str = "*", run_once: bool = True
):
    """Maintain one row per aircraft in ``target`` from the on-time stream.

    The table itself is the state: each batch is merged into it.
    """
    table = AlternatingTable(spark, target)
    flights = headed_flights(clean_ontime_rows(read_ontime_stream(spark, source, files)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, lambda current: latest_positions(batch if current is None else batch.union(current)))

    return _update_by_batch(flights, "append", merge, checkpoint, run_once)
