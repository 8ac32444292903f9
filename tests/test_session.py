from pyspark.sql import functions as F

from chronoframe.session import bounded_broadcast, session_setting


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_broadcast_only_within_the_bound(spark, capsys):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        facts = spark.range(0, 10_000).withColumn("k", F.col("id") % 100)
        small = spark.range(0, 100).withColumnRenamed("id", "k")
        within = facts.join(bounded_broadcast(small, max_rows=1_000), "k")
        beyond = facts.join(bounded_broadcast(small, max_rows=10), "k")
        plan_within = _plan(within, capsys)
        plan_beyond = _plan(beyond, capsys)
    assert "BroadcastHashJoin" in plan_within
    assert "BroadcastHashJoin" not in plan_beyond
    assert within.count() == beyond.count() == 10_000


def test_session_setting_restores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
