import pytest
from conftest import assert_same_bag, spark_rows

from chronoframe.plans import ads, marketing

CASES = [
    (ads.top_ads_by_province, ads.TOP_ADS_BY_PROVINCE_SQL),
    (ads.top_ads_late_clicks, ads.TOP_ADS_LATE_CLICKS_SQL),
    (ads.ad_click_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.province_click_view, ads.PROVINCE_CLICK_VIEW_SQL),
    (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (marketing.behavior_counts, marketing.BEHAVIOR_COUNTS_SQL),
    (marketing.channel_counts_csv, marketing.CHANNEL_COUNTS_CSV_SQL),
    (marketing.user_activity_union, marketing.USER_ACTIVITY_UNION_SQL),
    (marketing.two_feed_flat_merge, marketing.TWO_FEED_FLAT_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) >= 0


def test_blacklist_small_limit_has_alerts(spark, sf001):
    rows = spark_rows(ads.blacklist_alerts(ads.ad_click_blacklist(spark, sf001, limit=3)))
    keys = [r[:3] for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert all(r[3] == 3 and r[4] == "alert" for r in rows)
