import pytest
from conftest import assert_same_bag, spark_rows

from chronoframe.plans import topics as t

CASES = [
    (t.decode_browse_events, t.DECODE_BROWSE_EVENTS_SQL),
    (t.decode_product_versions, t.DECODE_PRODUCT_VERSIONS_SQL),
    (t.browse_product_enrichment, t.BROWSE_PRODUCT_ENRICHMENT_SQL),
    (t.click_redelivery_dedup, t.CLICK_REDELIVERY_DEDUP_SQL),
    (t.topic_partition_progress, t.TOPIC_PARTITION_PROGRESS_SQL),
    (t.partition_running_counts, t.PARTITION_RUNNING_COUNTS_SQL),
    (t.windowed_word_count, t.WINDOWED_WORD_COUNT_SQL),
    (t.sensor_threshold_alerts, t.SENSOR_THRESHOLD_ALERTS_SQL),
]


BROWSE_JOBS = {t.decode_browse_events, t.browse_product_enrichment}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    assert assert_same_bag(job(spark, sf001), sf001, sql) > 0
    if job in BROWSE_JOBS:
        # the odd copy holds browse messages without a value: the decode must fail the job
        with pytest.raises(Exception, match="malformed browse message"):
            job(spark, odd).collect()
    else:
        assert_same_bag(job(spark, odd), odd, sql)


def test_transcode_quotes_and_quarantine(spark, tmp_path):
    rows = [
        # made-up click messages for the test, one malformed and one with a comma and a quote
        ("clicks", 0, 1, "k1", '{"user": "a", "url": "/x,y", "cTime": "2025-03-03 00:00:00"}', None),
        ("clicks", 0, 2, "k2", '{"user": "b", "url": "/q\\"z", "cTime": "t"}', None),
        ("clicks", 0, 3, "k3", '{"user": "c", "url": "/cut', None),
        ("clicks", 0, 4, "k4", '{"user": 5, "url": "/n", "cTime": "t"}', None),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, msg_ts timestamp")
    base = str(tmp_path / "in")
    df.write.parquet(base + "/topic_messages.parquet")
    out = str(tmp_path / "out")
    got = sorted(spark_rows(t.click_log_transcode(spark, base, out=out)))
    assert got == [(0, 1, "k1", 'a,"/x,y",2025-03-03 00:00:00'), (0, 2, "k2", 'b,"/q""z",t')]
    quarantined = spark.read.parquet(out + "/quarantine").select("offset").collect()
    assert sorted(r.offset for r in quarantined) == [3, 4]
