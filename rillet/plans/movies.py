"""Trending movies: ratings scored over sliding windows and ranked per window.

The ratings file carries epoch-second timestamps.  A rating of 0 means "not
rated" and is dropped along with nulls.  Each rating counts in all 36 windows
of 180 minutes that slide every 5 minutes and contain it; the score of a movie
in a window is the sum of its ratings there.  The trending list keeps the three
best movies of every window (score descending, then item id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.times import from_epoch_seconds
from rillet.operators.overlap import most_similar
from rillet.operators.ranking import top_n_per_group
from rillet.operators.windows import hopping_aggregate
from rillet.session import use_utc
from rillet.sources.tables import read_table

WINDOW_SIZE = "180 minutes"
WINDOW_SLIDE = "5 minutes"
TOP_N = 3
#: A user likes a movie if one of the user's ratings of it is this high.
LIKED_FROM = 4
#: More rows than any file holds.
FILE_ROWS = 1 << 40


def real_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that were actually given (rating > 0), with their event time."""
    return ratings.where(F.col("rating") > 0).withColumn("rated_ts", from_epoch_seconds("rated_at"))


def movie_scores(ratings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Score (sum of ratings) and rating count per movie and sliding window."""
    real = ratings.where(F.col("rating") > 0).select(
        "item_id", "rating", (F.col("rated_at") * F.lit(1_000_000)).alias("t_us")
    )
    return hopping_aggregate(
        real, "t_us", size, slide, ["item_id"], {"score": ("sum", "rating"), "n_ratings": ("count", "rating")}
    )


def trending(scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` best movies of every window end, ranked 1..n."""
    ranked = top_n_per_group(scores, ["window_end"], [F.col("score").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "item_id", "score", F.col("rnk").cast("int"))


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return real_ratings(read_table(spark, base_dir, "ratings")).select(
        "user_id", "item_id", "rating", "rated_at", "rated_ts"
    )


def sliding_score(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    scores = movie_scores(read_table(spark, base_dir, "ratings"))
    return scores.select("item_id", "window_start", "window_end", "score", "n_ratings")


def trending_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return trending(movie_scores(read_table(spark, base_dir, "ratings")))


# Reference SQL (DuckDB) stating what the jobs above return.
FILTER_ROWS_SQL = """
SELECT user_id, item_id, rating, rated_at, to_timestamp(rated_at) AS rated_ts
FROM ratings WHERE rating > 0
"""

SLIDING_SCORE_SQL = """
WITH r AS (SELECT item_id, rating, rated_at FROM ratings WHERE rating > 0),
x AS (SELECT item_id, rating, (CAST(floor(rated_at / 300) AS BIGINT) + 1 + k) * 300 AS end_s
      FROM r CROSS JOIN range(0, 36) t(k))
SELECT item_id, to_timestamp(end_s - 10800) AS window_start, to_timestamp(end_s) AS window_end,
       CAST(sum(rating) AS BIGINT) AS score, count(*) AS n_ratings
FROM x GROUP BY item_id, end_s
"""

TRENDING_TOP_N_SQL = """
WITH r AS (SELECT item_id, rating, rated_at FROM ratings WHERE rating > 0),
x AS (SELECT item_id, rating, (CAST(floor(rated_at / 300) AS BIGINT) + 1 + k) * 300 AS end_s
      FROM r CROSS JOIN range(0, 36) t(k)),
s AS (SELECT end_s, item_id, CAST(sum(rating) AS BIGINT) AS score FROM x GROUP BY end_s, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY score DESC, item_id) AS rnk FROM s)
SELECT to_timestamp(end_s) AS window_end, item_id, score, CAST(rnk AS INTEGER) AS rnk FROM k WHERE rnk <= 3
"""


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings written as headerless CSV and read back by position with the fixed schema.

    Fields are written in the file's order (user, item, rating, time); a null
    is an empty field and a malformed line fails the read.
    """
    from rillet.session import work_folder
    from rillet.sinks.files import read_delimited, write_delimited
    from rillet.sources.tables import SCHEMAS

    use_utc(spark)
    folder = work_folder(spark, "ratings-csv") + "/ratings"
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "item_id", "rating", "rated_at")
    write_delimited(ratings, folder)
    return read_delimited(spark, folder, SCHEMAS["ratings"])


def in_file_order(rows: DataFrame) -> DataFrame:
    """Add ``file_pos`` to rows read from files: these follow each other by name, with a gap between their rows."""
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.select("_file").distinct().select("_file", F.row_number().over(Window.orderBy("_file")).alias("_number"))
    position = (F.col("_number") - 1) * F.lit(FILE_ROWS) + F.col("_row")
    return placed.join(files, "_file").select(*rows.columns, position.alias("file_pos"))


def time_violations(ratings: DataFrame, position: Column | None = None) -> DataFrame:
    """Ratings whose time is earlier than a rating before them.

    ``position`` gives their order, by default that in which Spark reads them.
    The largest earlier time is a two-level running maximum, as an
    ascending-time reader would track it.
    """
    from rillet.operators.lateness import with_watermark

    position = F.monotonically_increasing_id() if position is None else position
    rows = ratings.withColumn("file_pos", position).withColumn("rated_ts", from_epoch_seconds("rated_at"))
    marked = with_watermark(rows, "file_pos", "rated_ts", 0, "max_seen_us")
    late = marked.where(F.unix_micros("rated_ts") < F.col("max_seen_us"))
    return late.select(
        "file_pos", "user_id", "item_id", "rating", "rated_at",
        (F.col("max_seen_us") / F.lit(1_000_000)).cast("long").alias("max_seen_before"),
        ((F.col("max_seen_us") - F.unix_micros("rated_ts")) / F.lit(1_000_000)).cast("long").alias("behind_seconds"),
    )


def ascending_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings whose event time runs backwards against earlier rows of the file."""
    use_utc(spark)
    return time_violations(in_file_order(read_table(spark, base_dir, "ratings")), F.col("file_pos"))


CSV_ROUND_TRIP_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every movie, the three that most of its fans like too, by the share of fans in common."""
    rated = read_table(spark, base_dir, "ratings")
    likes = rated.where(F.col("rating") >= LIKED_FROM).where("user_id is not null and item_id is not null").select("user_id", "item_id").distinct()
    ranked = most_similar(likes, TOP_N)
    return ranked.select("item_id", F.col("rnk").cast("int").alias("rank"), "similar_item_id", "common_users", "similarity")


SIMILAR_MOVIES_SQL = """
WITH likes AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4 AND user_id IS NOT NULL AND item_id IS NOT NULL),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
common AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (
    SELECT c.*, common_users / (f.n + g.n - common_users)::DOUBLE AS similarity
    FROM common c JOIN fans f ON f.item_id = c.item_id JOIN fans g ON g.item_id = c.similar_item_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id))::INTEGER AS rank,
       similar_item_id, common_users, similarity
FROM scored QUALIFY rank <= 3
"""
