import pytest
from conftest import assert_same_bag

from chronoframe.plans import shop


@pytest.mark.parametrize(
    "job,sql",
    [
        (shop.hot_items, shop.HOT_ITEMS_SQL),
        (shop.page_view_total, shop.PAGE_VIEW_TOTAL_SQL),
        (shop.unique_visitor_total, shop.UNIQUE_VISITOR_TOTAL_SQL),
        (shop.hourly_page_views, shop.HOURLY_PAGE_VIEWS_SQL),
        (shop.hourly_unique_visitors, shop.HOURLY_UNIQUE_VISITORS_SQL),
        (shop.daily_category_funnel, shop.DAILY_CATEGORY_FUNNEL_SQL),
        (shop.view_buy_conversion_window, shop.VIEW_BUY_CONVERSION_WINDOW_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        n = assert_same_bag(job(spark, base), base, sql)
        assert n > 0


def test_approx_visitors_within_bound(spark, sf001):
    from conftest import duck_rows, spark_rows

    exact = {r[0]: r[2] for r in duck_rows(sf001, shop.HOURLY_UNIQUE_VISITORS_SQL)}
    approx = {r[0]: r[2] for r in spark_rows(shop.hourly_unique_visitors_approx(spark, sf001))}
    assert exact.keys() == approx.keys()
    for hour, want in exact.items():
        bound = 2 if want < 40 else 0.05 * want
        assert abs(approx[hour] - want) <= bound


def test_hourly_text_files(spark, sf001, odd, tmp_path):
    import os

    for i, base in enumerate((sf001, odd)):
        out = str(tmp_path / f"a{i}")
        assert assert_same_bag(shop.hourly_behavior_text_files(spark, base, out=out), base,
                               shop.HOURLY_BEHAVIOR_TEXT_FILES_SQL) > 0
        folders = [d for d in os.listdir(out) if d.startswith("bucket=")]
        assert folders and all(len(d) == len("bucket=2025-03-03 10") for d in folders)


def test_user_sessions(spark, sf001, odd):
    for base in (sf001, odd):
        assert assert_same_bag(shop.user_session_stats(spark, base), base, shop.USER_SESSION_STATS_SQL) > 0
