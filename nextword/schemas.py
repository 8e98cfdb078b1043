"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw yearly 3-gram records as they land: record number, text line, shard.
RAW = _struct(("key", L), ("value", S), ("shard_id", L))

# One typed yearly observation of a trigram.
NGRAMS = _struct(("w1", S), ("w2", S), ("w3", S), ("year", I), ("occurrences", L))

# Typed records that keep their origin.
RECORDS = _struct(
    ("shard_id", L), ("key", L), ("w1", S), ("w2", S), ("w3", S), ("year", I), ("occurrences", L)
)

# Malformed raw records set aside with the reason.
QUARANTINE = _struct(("shard_id", L), ("key", L), ("value", S), ("reason", S))

COUNTS = _struct(("w1", S), ("w2", S), ("w3", S), ("n3", L))

ROLLUP = _struct(("w1", S), ("w2", S), ("w3", S), ("level", L), ("total", L))

STAT_COLUMNS = ["n1", "n2", "n3", "c0", "c1", "c2"]
STATS = _struct(("w1", S), ("w2", S), ("w3", S), *[(c, L) for c in STAT_COLUMNS])

KB = _struct(("w1", S), ("w2", S), ("w3", S), ("prob", D))

CORPUS_SHARDS = _struct(
    ("shard_id", L), ("path", S), ("corpus", S), ("version", S), ("codec", S),
    ("declared_records", L), ("size_bytes", L), ("landed_at", T.TimestampType()),
)

PREDICTION_REQUESTS = _struct(
    ("request_id", L), ("session_id", L), ("client_ts", T.TimestampType()),
    ("received_at", T.TimestampType()), ("typed", S), ("locale", S), ("k", I),
)

SUGGESTION_FEEDBACK = _struct(
    ("feedback_id", L), ("request_id", L), ("event_ts", T.TimestampType()),
    ("shown", T.ArrayType(S)), ("chosen_rank", I), ("next_word", S), ("model_version", S),
)

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

WORDS = ["w1", "w2", "w3"]


def words_not_null(df):
    """``df`` with w1, w2, w3 declared non-NULL (their values never are).

    Files hand back every column as nullable; with the words known to be
    present, Catalyst sees every use of a trigram total as the same plan and
    reuses its shuffle.
    """
    from pyspark.sql import functions as F

    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in WORDS else F.col(c) for c in df.columns])
