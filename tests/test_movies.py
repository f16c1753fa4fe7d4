from pyspark.sql import types as T

from rillet.operators import overlap
from rillet.plans import movies
from tests.oracle import assert_matches_sql


def test_trending_matches_sql(spark, sf_dir):
    assert_matches_sql(movies.trending_top_n(spark, sf_dir), sf_dir, movies.TRENDING_TOP_N_SQL)


def test_trending_on_odd_rows(spark, odd_dir):
    assert_matches_sql(movies.trending_top_n(spark, odd_dir), odd_dir, movies.TRENDING_TOP_N_SQL)


def test_sliding_score_matches_sql(spark, sf_dir):
    assert_matches_sql(movies.sliding_score(spark, sf_dir), sf_dir, movies.SLIDING_SCORE_SQL)


def test_sliding_windows_shuffle_ratings_and_panes_once(spark, sf_dir, capsys):
    movies.sliding_score(spark, sf_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_filter_rows_matches_sql(spark, odd_dir):
    assert_matches_sql(movies.filter_rows(spark, odd_dir), odd_dir, movies.FILTER_ROWS_SQL)


def test_similar_movies_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(movies.similar_movies(spark, folder), folder, movies.SIMILAR_MOVIES_SQL)


def test_similar_movies_never_make_rows_of_pairs(spark, sf_dir, capsys):
    movies.similar_movies(spark, sf_dir).explain()
    assert "Join" not in capsys.readouterr().out


def test_most_similar_equals_brute_force(spark):
    # Made-up likes: every user likes the multiples of a number, and one movie is liked by all.
    likes = [(u, i * 10**12) for u in range(1, 40) for i in range(60) if i % (u % 7 + 2) == 0]
    fans = {}
    for user, item in likes:
        fans.setdefault(item, set()).add(user)
    want = []
    for item, users in fans.items():
        shares = sorted((-len(users & other) / len(users | other), o) for o, other in fans.items() if o != item and users & other)
        want += [(item, o, -s, rank) for rank, (s, o) in enumerate(shares[:3], 1)]
    rows = spark.createDataFrame(likes, "user_id long, item_id long")
    for blocks in (1, 5):
        got = overlap.most_similar(rows, 3, blocks).select("item_id", "similar_item_id", "similarity", "rnk")
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_trending_schema(spark, sf_dir):
    df = movies.trending_top_n(spark, sf_dir)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        ("window_end", T.TimestampType()), ("item_id", T.LongType()),
        ("score", T.LongType()), ("rnk", T.IntegerType()),
    ]


def test_single_rating_lands_in_36_windows(spark):
    rows = [(196, 242, 3, 881250949), (1, 242, 0, 881250949), (2, 7, None, 881250949)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating bigint, rated_at bigint")
    scores = movies.movie_scores(ratings).collect()
    assert len(scores) == 36
    assert {r.item_id for r in scores} == {242} and {r.score for r in scores} == {3}
    top = movies.trending(movies.movie_scores(ratings)).collect()
    assert len(top) == 36 and {r.rnk for r in top} == {1}


def test_ties_break_by_item_and_doubling_keeps_ranks(spark):
    rows = [(1, 5, 4, 1000), (2, 3, 4, 1000), (3, 9, 5, 1000), (4, 8, 1, 1000)]
    schema = "user_id bigint, item_id bigint, rating bigint, rated_at bigint"
    once = movies.trending(movies.movie_scores(spark.createDataFrame(rows, schema)))
    twice = movies.trending(movies.movie_scores(spark.createDataFrame(rows + rows, schema)))
    a = sorted((r.window_end, r.rnk, r.item_id, r.score) for r in once.collect())
    b = sorted((r.window_end, r.rnk, r.item_id, r.score // 2) for r in twice.collect())
    assert a == b
    first = [r.item_id for r in sorted(once.collect(), key=lambda r: (r.window_end, r.rnk))[:3]]
    assert first == [9, 3, 5]
