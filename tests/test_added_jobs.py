import pytest
from conftest import assert_same_bag

from chronoframe.plans import ads, feeds, marketing, orders, sensors, shop

CASES = [
    (sensors.sensor_daily_summary, sensors.SENSOR_DAILY_SUMMARY_SQL),
    (sensors.sensor_hourly_series, sensors.SENSOR_HOURLY_SERIES_SQL),
    (feeds.watermark_delay_choice, feeds.WATERMARK_DELAY_CHOICE_SQL),
    (marketing.app_channel_funnel, marketing.APP_CHANNEL_FUNNEL_SQL),
    (ads.ad_daily_reach, ads.AD_DAILY_REACH_SQL),
    (shop.buyer_retention, shop.BUYER_RETENTION_SQL),
    (orders.order_payment_timeouts, orders.ORDER_PAYMENT_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) > 0
