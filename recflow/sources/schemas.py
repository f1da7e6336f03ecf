"""Fixed schemas of the raw input tables (no inference on read)."""

from pyspark.sql import types as T

_L, _S, _D, _TS, _I = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS = {
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("ts", _TS)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "links": _schema(("movie_id", _L), ("imdb_id", _S), ("tmdb_id", _L)),
    "tags": _schema(("user_id", _L), ("movie_id", _L), ("tag", _S), ("ts", _TS)),
    "title_basics": _schema(
        ("tconst", _S), ("title_type", _S), ("primary_title", _S), ("is_adult", _S),
        ("start_year", _S), ("end_year", _S), ("runtime_minutes", _S), ("genres", _S)),
    "title_ratings": _schema(("tconst", _S), ("average_rating", _S), ("num_votes", _S)),
    "crew": _schema(("tconst", _S), ("directors", _S), ("writers", _S)),
    "principals": _schema(
        ("tconst", _S), ("ordering", _I), ("nconst", _S), ("category", _S),
        ("job", _S), ("characters", _S)),
    "people": _schema(
        ("nconst", _S), ("primary_name", _S), ("birth_year", _S), ("death_year", _S),
        ("primary_profession", _S)),
    "rating_events": _schema(("seq", _L), ("arrived", _TS), ("body", _S)),
}

# Schema of the message body of a live rating event.
EVENT_BODY_FIELDS = ("user_id", "movie_id", "rating", "timestamp")
