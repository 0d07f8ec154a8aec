"""Plan checks: no job pairs rows without a key or evaluates Python row by row."""

import io
from contextlib import redirect_stdout

import pytest

from marquee.plans import housing, members, movies, spend, weblog

JOBS = [
    spend.run_customer_spend,
    spend.run_top_spenders,
    spend.run_customer_spend_from_lines,
    members.run_friends_by_age,
    members.run_members_quality_report,
    housing.run_unit_price_by_stores,
    housing.run_house_sales_quality_report,
    movies.run_movie_pair_genre_overlap,
    movies.run_similar_movies,
    movies.run_similar_movies_all_anchors,
    movies.run_genre_rating_stats,
    movies.run_ratings_quality_report,
    movies.run_ratings_by_age,
    weblog.run_endpoint_sliding_counts,
    weblog.run_top_endpoints_per_window,
    weblog.run_daily_unique_hosts,
    weblog.run_late_line_report,
    weblog.run_distinct_hosts_per_endpoint_approx,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_keyless_join_or_row_python(spark, small_folder, job):
    plan = _plan(job(spark, small_folder))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, small_folder):
    plan = _plan(spend.run_top_spenders(spark, small_folder))
    assert "ReadSchema: struct<customer_id:bigint,amount_spent:double>" in plan
    pairs = _plan(movies.run_movie_pair_cosine(spark, small_folder))
    assert "GreaterThan(rating,3)" in pairs and "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int>" in pairs
