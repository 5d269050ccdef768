"""Physical plans stay JVM-side, push filters to the scan and avoid cartesian products."""

import pytest

from starhouse.plans import dimensions, reports, staging, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.category_ratings, reports.rolling_30d_business_reviews, reports.checkin_gaps,
    reports.review_trend_by_state, staging.failed_conversions, dimensions.build_category_tokens,
])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_projection_and_filters_reach_the_scan(spark, sf001):
    from starhouse.plans.sampling import first_lines
    from starhouse.sources.feeds import read_feed

    df = first_lines(read_feed(spark, sf001, "feed_lines"), "review", 10).select("line_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,review)" in text
    assert "ReadSchema: struct<line_id:bigint,feed:string,file_name:string,line_no:bigint>" in text


def test_build_twice_gives_identical_tables(spark, sf001):
    a = warehouse.build_fact_review(spark, sf001)
    b = warehouse.build_fact_review(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
