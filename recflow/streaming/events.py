"""Live rating messages: classification, validation and the ingest stream.

The queue of rating messages is read with Structured Streaming.  Each
message is classified once (``accepted``, ``malformed``, ``incomplete``
or ``out_of_range``); accepted messages become typed events with their
event time in UTC, the others go to a quarantine table with their body
and status.  Sinks write each micro-batch into its own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a failure replaces its
own output and the checkpoint makes restarts exactly-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.session import store_path
from recflow.sources.raw import raw_path, read_raw, table_files
from recflow.sources.schemas import RAW_SCHEMAS

RATING_MIN = 1.0
RATING_MAX = 5.0
# ISO-8601 date and time, optional seconds and fraction, and a zone offset (Z, +hh, +hhmm or +hh:mm).
ISO_WITH_OFFSET = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(?:Z|([+-]\d{2})(?::?(\d{2}))?)\z"
# The usual form, with nothing left out: Spark reads it as it is.
ISO_IN_FULL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?[+-]\d{2}:\d{2}\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BODY_SCHEMA = "user_id long, movie_id long, rating double, timestamp string"
STATUSES = ("accepted", "malformed", "incomplete", "out_of_range")
# Layout version of streaming outputs and checkpoints; a change of the
# classification or of a state definition gets fresh folders.
STATE_VERSION = "6"


def is_json_object(body: str) -> Column:
    """Whether the whole text is one JSON object, with nothing after it.

    Spark's parser stops at the end of the first value, so the text is read
    inside a list and inside an object: text that closes one of them early, or
    adds a second value, breaks the other.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body string", STRICT_JSON)
    return F.coalesce(F.col(body).rlike(r"^\s*\{") & (F.size(listed) == 1) & held["body"].isNotNull(), F.lit(False))


def iso_time(text: str) -> Column:
    """The instant of an ISO-8601 time with offset, else null."""
    def part(i: int, default: str) -> Column:
        found = F.regexp_extract(text, ISO_WITH_OFFSET, i)
        return F.when(found == "", F.lit(default)).otherwise(found)

    full = F.concat(part(1, ""), part(2, ":00"), part(3, "+00"), F.lit(":"), part(4, "00"))
    return (F.when(F.col(text).rlike(ISO_IN_FULL), F.col(text).try_cast("timestamp"))
            .when(F.col(text).rlike(ISO_WITH_OFFSET), full.try_cast("timestamp")))


def computed_once(*columns: Column | str) -> Column:
    """``columns`` as columns of a ``select`` that are computed once a row, however often later steps read them.

    A filter on the status would otherwise repeat the parsing for every field that it reads.
    """
    return F.inline(F.array(F.struct(*columns)))


def classify(events: DataFrame) -> DataFrame:
    """Add ``status`` and the typed fields to raw (seq, arrived, body) rows.

    * malformed: the body as a whole is not one JSON object;
    * incomplete: a field is missing or null, an id is not an integer, the
      rating is not a JSON number, or the time is not ISO-8601 with offset;
    * out_of_range: rating outside [1, 5];
    * accepted otherwise.  Extra keys are ignored.

    Works on batch and streaming DataFrames alike (row-local expressions).
    """
    parsed = events.select("seq", "arrived", "body", computed_once(
        (~is_json_object("body")).alias("_bad"),
        F.from_json("body", BODY_SCHEMA, STRICT_JSON).alias("_j"),
        # Spark reads quoted words such as "NaN" as numbers
        F.get_json_object("body", "$.rating").rlike("[A-DF-Za-df-z]").alias("_word")))
    parsed = parsed.select("seq", "arrived", "body", "_bad",
                           F.col("_j.user_id").alias("user_id"), F.col("_j.movie_id").alias("movie_id"),
                           F.when(~F.col("_word"), F.col("_j.rating")).alias("rating"),
                           F.col("_j.timestamp").alias("_ts_text"))
    parsed = parsed.select("seq", "arrived", "body", computed_once(
        "_bad", "user_id", "movie_id", "rating", iso_time("_ts_text").alias("ts")))
    rating = F.col("rating")
    status = (F.when(F.col("_bad"), F.lit("malformed"))
              .when(F.col("user_id").isNull() | F.col("movie_id").isNull() | rating.isNull() | F.col("ts").isNull(),
                    F.lit("incomplete"))
              .when((rating < RATING_MIN) | (rating > RATING_MAX), F.lit("out_of_range"))
              .otherwise(F.lit("accepted")))
    return parsed.select("seq", "arrived", "body", status.alias("status"), "user_id", "movie_id", "rating", "ts")


def accepted_events(classified: DataFrame) -> DataFrame:
    """Typed accepted events: seq, user_id, movie_id, rating, ts (UTC), arrived."""
    return (classified.filter(F.col("status") == "accepted")
            .select("seq", "user_id", "movie_id", "rating", "ts", "arrived"))


def rejected_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") != "accepted").select("seq", "arrived", "body", "status")


def event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating queue as an unbounded source.

    ``rating_events.parquet`` in ``data_dir`` may be one file or a folder of
    part files; files that are added later are read by the next run.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["rating_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream starts from a folder or a pattern, so the pattern names exactly this table.
    return reader.parquet(f"{data_dir.rstrip('/')}/rating_events.parque[t]")


SOURCE_SCHEMA = "path string, length long, modified long, generation long"


def source_generation(spark: SparkSession, data_dir: str) -> int:
    """How often files of the queue that were already known have changed.

    Every file is recorded with its length and modification time when it is
    first seen.  New files belong to the generation in force, whose streams
    read them next.  A recorded file with another length or time was replaced:
    a new generation begins, and with it every stream over this queue.
    """
    record = store_path(spark, "streams", "sources", f"v{STATE_VERSION}-{_source_key(data_dir)}")
    known = read_batches(spark, record, SOURCE_SCHEMA).collect()  # one row a file
    generation = max((row["generation"] for row in known), default=0)
    seen = {row["path"]: (row["length"], row["modified"]) for row in known if row["generation"] == generation}
    files = table_files(spark, raw_path(data_dir, "rating_events"))
    if any(files.get(path, version) != version for path, version in seen.items()):
        generation, seen = generation + 1, {}
    new = [(path, *version, generation) for path, version in files.items() if path not in seen]
    if new:
        spark.createDataFrame(new, SOURCE_SCHEMA).coalesce(1).write.mode("append").parquet(record)
    return generation


def _source_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def stream_home(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one streaming job over one source: checkpoint plus output tables."""
    generation = source_generation(spark, data_dir)
    return store_path(spark, "streams", f"v{STATE_VERSION}", f"{job}-{_source_key(data_dir)}-{generation}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a per-batch table (empty when nothing was written yet)."""
    try:
        return spark.read.schema(schema).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available_now(stream: DataFrame, home: str, on_batch) -> None:
    """Process everything available now, then stop; resumes from ``home``'s checkpoint."""
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


ACCEPTED_SCHEMA = "seq long, user_id long, movie_id long, rating double, ts timestamp, arrived timestamp"
QUARANTINE_SCHEMA = "seq long, arrived timestamp, body string, status string"


def ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest stream (validate and route) and return (accepted, quarantine) tables.

    Re-running resumes from the checkpoint: messages already written are
    not written again, so the tables stay the same.
    """
    home = stream_home(spark, "ingest", data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        write_batch(accepted_events(classified), f"{home}/accepted", batch_id)
        write_batch(rejected_events(classified), f"{home}/quarantine", batch_id)
        classified.unpersist()

    run_available_now(event_stream(spark, data_dir), home, on_batch)
    acc = read_batches(spark, f"{home}/accepted", ACCEPTED_SCHEMA)
    quar = read_batches(spark, f"{home}/quarantine", QUARANTINE_SCHEMA)
    return acc, quar


def validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the queue (batch read), for jobs that need them as a table."""
    return accepted_events(classify(read_raw(spark, data_dir, "rating_events")))


# --- jobs over a data folder ---------------------------------------------

def parse_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every delivered message, from the ingest stream's two tables."""
    acc, quar = ingest(spark, data_dir)
    return acc.select("seq", F.lit("accepted").alias("status")).unionByName(quar.select("seq", "status"))


def validate_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, _ = ingest(spark, data_dir)
    return acc.select("seq", "user_id", "movie_id", "rating", "ts", "arrived")


def rating_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written per status by the ingest stream."""
    acc, quar = ingest(spark, data_dir)
    return (acc.select(F.lit("accepted").alias("status")).unionByName(quar.select("status"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("messages")))


# --- reference SQL (DuckDB) ---------------------------------------------

CLASSIFY_SQL_CTE = r"""
SELECT seq, arrived, body,
  CASE
    WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
    WHEN coalesce(json_type(body, '$.user_id'), '') NOT IN ('UBIGINT', 'BIGINT')
      OR coalesce(json_type(body, '$.movie_id'), '') NOT IN ('UBIGINT', 'BIGINT')
      OR coalesce(json_type(body, '$.rating'), '') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      OR coalesce(json_type(body, '$.timestamp'), '') <> 'VARCHAR'
      OR NOT regexp_full_match(json_extract_string(body, '$.timestamp'),
                               '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
      THEN 'incomplete'
    WHEN CAST(json_extract(body, '$.rating') AS DOUBLE) < 1
      OR CAST(json_extract(body, '$.rating') AS DOUBLE) > 5 THEN 'out_of_range'
    ELSE 'accepted' END AS status
FROM rating_events"""
ACCEPTED_SQL_CTE = """
SELECT seq, CAST(json_extract(body, '$.user_id') AS BIGINT) AS user_id,
       CAST(json_extract(body, '$.movie_id') AS BIGINT) AS movie_id,
       CAST(json_extract(body, '$.rating') AS DOUBLE) AS rating,
       CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS ts, arrived
FROM ev WHERE status = 'accepted'"""
EVENTS_CTES = {"ev": CLASSIFY_SQL_CTE, "acc": ACCEPTED_SQL_CTE}

PARSE_EVENTS_SQL = "WITH ev AS (" + CLASSIFY_SQL_CTE + ")\nSELECT seq, status FROM ev"
VALIDATE_EVENTS_SQL = ("WITH ev AS (" + CLASSIFY_SQL_CTE + "),\nacc AS (" + ACCEPTED_SQL_CTE + ")\n"
                       "SELECT * FROM acc")
RATING_STREAM_INGEST_SQL = ("WITH ev AS (" + CLASSIFY_SQL_CTE + ")\n"
                            "SELECT status, count(*) AS messages FROM ev GROUP BY status")
