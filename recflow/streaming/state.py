"""Live state kept by streaming queries: rated sets, latest ratings, trending.

Each query reads the rating queue as a stream, keeps its state in the
state store (RocksDB when the session does not name another provider) and
writes through ``foreachBatch``:

* keyed tables (rated set, latest rating) run in ``update`` mode and append
  each micro-batch's changed keys to a per-batch change log; the current
  table is the newest row per key, so a replayed batch is idempotent and
  readers never see a half-written table;
* trending runs in ``complete`` mode and writes a new snapshot per refresh;
  an empty refresh writes nothing, so readers keep the previous list.

Batch forms of the same definitions (``*_batch``) serve jobs that start
from a table of accepted events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recflow.operators.topn import top_n
from recflow.streaming.events import (
    EVENTS_CTES,
    accepted_events,
    classify,
    event_stream,
    ingest,
    read_batches,
    stream_home,
    write_batch,
)

TRENDING_SIZE = 20
TRENDING_SHOWN = 10
TRENDING_REFRESH = "30 seconds"
LATE_AFTER_DAYS = 3
# Base-2 logarithm of a rater sketch's size: its counts have a relative standard deviation of 0.8%.
SKETCH_SIZE = 14
# Rows per seq range when computing the running event-time maximum.
SEQ_RANGE_ROWS = 1_000_000


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(stream: DataFrame, home: str, mode: str, on_batch, trigger: dict | None = None):
    _use_rocksdb(stream.sparkSession)
    writer = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
              .option("checkpointLocation", f"{home}/checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query


def _accepted_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_events(classify(event_stream(spark, data_dir)))


# --- batch definitions ---------------------------------------------------

def rated_set_batch(accepted: DataFrame) -> DataFrame:
    """Distinct (user, movie) of accepted events with the earliest event time."""
    return accepted.groupBy("user_id", "movie_id").agg(F.min("ts").alias("first_ts"))


def latest_rating_batch(accepted: DataFrame) -> DataFrame:
    """Rating and time of each pair's event with the greatest (ts, seq), plus the event count."""
    return (accepted.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "seq", "rating")).alias("_l"), F.count(F.lit(1)).alias("events"))
            .select("user_id", "movie_id", F.col("_l.rating").alias("rating"), F.col("_l.ts").alias("ts"),
                    "events"))


def trending_batch(accepted: DataFrame, size: int = TRENDING_SIZE) -> DataFrame:
    """Movies with the most distinct raters, all time; rank by raters then movie id."""
    raters = (accepted.select("user_id", "movie_id").distinct()
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")))
    return _rank_trending(raters, size)


def _rank_trending(raters: DataFrame, size: int) -> DataFrame:
    ranked = raters.orderBy(F.col("raters").desc(), F.col("movie_id").asc()).limit(size)
    return ranked.select("movie_id", "raters", F.row_number().over(
        Window.orderBy(F.col("raters").desc(), F.col("movie_id").asc())).cast("int").alias("rank"))


def trending_scores(trending: DataFrame, shown: int = TRENDING_SHOWN) -> DataFrame:
    """First ``shown`` trending movies scored 1.0, 0.99, ..."""
    return (trending.filter(F.col("rank") <= shown)
            .select("movie_id", (F.lit(1.0) - F.lit(0.01) * (F.col("rank") - 1)).alias("score"), "rank"))


def late_flags(accepted: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Mark events whose ts is over ``days`` before the greatest ts of earlier-seq events.

    The running maximum follows ``seq`` order.  It is computed exactly in
    seq ranges: the maximum of all earlier ranges (a small table) combined
    with a running maximum inside the row's own range, so no single task
    sees the whole stream.
    """
    b = F.floor(F.col("seq") / F.lit(SEQ_RANGE_ROWS))
    ev = accepted.withColumn("_b", b)
    per_range = ev.groupBy("_b").agg(F.max("ts").alias("_bmax"))
    before = per_range.withColumn(
        "_prev", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_prev")
    inside = F.max("ts").over(Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_in", inside).join(before, "_b")
    prior = F.greatest(F.col("_in"), F.col("_prev"))
    late = F.coalesce(F.col("ts") < prior - F.expr(f"INTERVAL {days} DAYS"), F.lit(False))
    return ev.withColumn("late", late).drop("_b", "_in", "_prev")


def utc_day(ts) -> F.Column:
    """'YYYY-MM-DD' of the UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def windowed_trending_batch(accepted: DataFrame, size: int = TRENDING_SIZE) -> tuple[DataFrame, DataFrame]:
    """(ranking per UTC day, late-event count) for on-time events."""
    flagged = late_flags(accepted)
    on_time = flagged.filter(~F.col("late"))
    raters = (on_time.select(utc_day("ts").alias("day"), "movie_id", "user_id").distinct()
              .groupBy("day", "movie_id").agg(F.count(F.lit(1)).alias("raters")))
    ranked = top_n(raters, ["day"], [F.col("raters").desc(), F.col("movie_id").asc()], size)
    late = flagged.filter(F.col("late")).agg(F.count(F.lit(1)).alias("late_events"))
    return ranked.select("day", "movie_id", "raters", F.col("rank").cast("int")), late


def rater_sketches(accepted: DataFrame) -> DataFrame:
    """A sketch of each movie's raters; one of few raters lists them, so it takes little room."""
    return accepted.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("sketch"))


def approx_raters(accepted: DataFrame) -> DataFrame:
    """Approximate number of distinct raters of each movie."""
    return rater_sketches(accepted).select("movie_id", F.hll_sketch_estimate("sketch").alias("raters"))


def approx_trending_batch(accepted: DataFrame, size: int = TRENDING_SIZE) -> DataFrame:
    raters = approx_raters(accepted)
    return _rank_trending(raters, size).withColumnRenamed("raters", "approx_raters")


# --- streaming queries ---------------------------------------------------

RATED_SCHEMA = "user_id long, movie_id long, first_ts timestamp"
LATEST_SCHEMA = "user_id long, movie_id long, rating double, ts timestamp, events long"
TRENDING_SCHEMA = "movie_id long, raters long, rank int"


def rated_set_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every user's rated set in streaming state; return the current table."""
    home = stream_home(spark, "rated_set", data_dir)
    agg = rated_set_batch(_accepted_stream(spark, data_dir))
    _run(agg, home, "update", lambda df, bid: write_batch(df, f"{home}/changes", bid))
    changes = read_batches(spark, f"{home}/changes", RATED_SCHEMA)
    return changes.groupBy("user_id", "movie_id").agg(F.min("first_ts").alias("first_ts"))


def latest_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each pair's latest rating by event time in streaming state; return the current table."""
    home = stream_home(spark, "latest_rating", data_dir)
    agg = latest_rating_batch(_accepted_stream(spark, data_dir))
    _run(agg, home, "update", lambda df, bid: write_batch(df, f"{home}/changes", bid))
    changes = read_batches(spark, f"{home}/changes", LATEST_SCHEMA + ", batch_id long")
    return (changes.groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "ts", "events"), "batch_id").alias("_l"))
            .select("user_id", "movie_id", "_l.rating", "_l.ts", "_l.events"))


def write_snapshot(raters: DataFrame, home: str, batch_id: int) -> None:
    """Write the ranking of one refresh; an empty one writes nothing."""
    # Kept, since asking for a row and writing would each read and update the whole state.
    snapshot = _rank_trending(raters, TRENDING_SIZE).persist()
    if snapshot.take(1):
        write_batch(snapshot, f"{home}/snapshots", batch_id)
    snapshot.unpersist()


def _trending_stream(spark: SparkSession, data_dir: str, approx: bool, trigger: dict | None = None):
    home = stream_home(spark, "approx_trending" if approx else "trending", data_dir)
    acc = _accepted_stream(spark, data_dir)
    if approx:
        counts = approx_raters(acc)
    else:
        counts = (acc.dropDuplicates(["user_id", "movie_id"])
                  .groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")))

    query = _run(counts, home, "complete", lambda df, bid: write_snapshot(df, home, bid), trigger)
    return home, query


def latest_snapshot(spark: SparkSession, home: str) -> DataFrame:
    snaps = read_batches(spark, f"{home}/snapshots", TRENDING_SCHEMA + ", batch_id long")
    newest = snaps.agg(F.max("batch_id")).scalar()
    return snaps.filter(F.col("batch_id") == newest).drop("batch_id")


def start_trending(spark: SparkSession, data_dir: str):
    """Long-running trending refresh every 30 seconds (returns the running query)."""
    return _trending_stream(spark, data_dir, approx=False, trigger={"processingTime": TRENDING_REFRESH})[1]


DAILY_SCHEMA = "day string, movie_id long, raters long"


def windowed_trending_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None):
    """Daily trending as a stream with state bounded by event time.

    A watermark of ``LATE_AFTER_DAYS`` days drops late events and lets the
    state of finished days be evicted; distinct raters per (UTC day, movie)
    are exact sets inside that state.  Spark advances the watermark per
    micro-batch (the greatest event time of earlier batches minus the
    delay), so lateness is judged against earlier batches, the streaming
    form of the per-event rule of :func:`late_flags`.  Each batch appends
    its changed (day, movie) counts to a change log; the number of dropped
    late events is read from the query progress.
    Returns (home, query).
    """
    home = stream_home(spark, "windowed_trending", data_dir)
    acc = _accepted_stream(spark, data_dir).withWatermark("ts", f"{LATE_AFTER_DAYS} days")
    counts = (acc.groupBy(F.window("ts", "1 day").alias("w"), "movie_id")
              .agg(F.size(F.collect_set("user_id")).cast("long").alias("raters"))
              .select(utc_day("w.start").alias("day"), "movie_id", "raters"))
    query = _run(counts, home, "update", lambda df, bid: write_batch(df, f"{home}/changes", bid), trigger)
    return home, query


def daily_ranking(spark: SparkSession, home: str, size: int = TRENDING_SIZE) -> DataFrame:
    """Current per-day top movies from the daily change log (newest count per key)."""
    changes = read_batches(spark, f"{home}/changes", DAILY_SCHEMA + ", batch_id long")
    latest = changes.groupBy("day", "movie_id").agg(F.max_by("raters", "batch_id").alias("raters"))
    ranked = top_n(latest, ["day"], [F.col("raters").desc(), F.col("movie_id").asc()], size)
    return ranked.select("day", "movie_id", "raters", F.col("rank").cast("int"))


def dropped_late_events(query) -> int:
    """Late rows dropped by the watermark over the query's recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in getattr(progress, "stateOperators", None) or []:
            total += int(getattr(op, "numRowsDroppedByWatermark", 0) or 0)
    return total


# --- jobs over a data folder ---------------------------------------------

def rated_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_set_stream(spark, data_dir)


def latest_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rating_stream(spark, data_dir)


def trending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    home, _ = _trending_stream(spark, data_dir, approx=False)
    return latest_snapshot(spark, home)


def trending_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_scores(trending_job(spark, data_dir))


def approx_trending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    home, _ = _trending_stream(spark, data_dir, approx=True)
    return latest_snapshot(spark, home).withColumnRenamed("raters", "approx_raters")


def windowed_trending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trending over the ingested accepted events; the late-event count goes to a side table."""
    acc, _ = ingest(spark, data_dir)
    ranked, late = windowed_trending_batch(acc)
    late.write.mode("overwrite").parquet(stream_home(spark, "windowed_trending_late", data_dir))
    return ranked


# --- reference SQL (DuckDB) ---------------------------------------------

def _with_events(final: str) -> str:
    return ("WITH ev AS (" + EVENTS_CTES["ev"] + "),\nacc AS (" + EVENTS_CTES["acc"] + ")\n" + final.strip())


RATED_SET_SQL = _with_events("SELECT user_id, movie_id, min(ts) AS first_ts FROM acc GROUP BY user_id, movie_id")
LATEST_RATING_SQL = _with_events("""
SELECT user_id, movie_id, arg_max(rating, (ts, seq)) AS rating, max(ts) AS ts, count(*) AS events
FROM acc GROUP BY user_id, movie_id""")
TRENDING_SQL = _with_events("""
SELECT movie_id, raters, CAST(row_number() OVER (ORDER BY raters DESC, movie_id) AS INTEGER) AS rank
FROM (SELECT movie_id, count(DISTINCT user_id) AS raters FROM acc GROUP BY movie_id)
ORDER BY raters DESC, movie_id LIMIT 20""")
TRENDING_SCORES_SQL = _with_events("""
SELECT movie_id, 1.0 - 0.01 * (rank - 1) AS score, rank FROM (
  SELECT movie_id, CAST(row_number() OVER (ORDER BY raters DESC, movie_id) AS INTEGER) AS rank
  FROM (SELECT movie_id, count(DISTINCT user_id) AS raters FROM acc GROUP BY movie_id))
WHERE rank <= 10""")
WINDOWED_TRENDING_SQL = _with_events("""
SELECT day, movie_id, raters, rank FROM (
  SELECT day, movie_id, raters,
         CAST(row_number() OVER (PARTITION BY day ORDER BY raters DESC, movie_id) AS INTEGER) AS rank
  FROM (SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, movie_id, count(DISTINCT user_id) AS raters
        FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
              FROM acc)
        WHERE prior IS NULL OR ts >= prior - INTERVAL 3 DAYS
        GROUP BY day, movie_id))
WHERE rank <= 20""")
