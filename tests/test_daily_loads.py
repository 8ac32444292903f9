"""Daily loads: results against SQL, and loads that are run again."""

import pytest
from conftest import assert_same_bag, spark_rows

from chronoframe.plans import ingest, students
from chronoframe.session import configure, work_dir
from chronoframe.sinks.daily import finished_loads, merged_table
from chronoframe.sources.tables import read_table


@pytest.mark.parametrize(
    ("job", "sql"), [(students.student_daily_merge, students.STUDENT_DAILY_MERGE_SQL), (ingest.topic_ingest, ingest.TOPIC_INGEST_SQL)]
)
def test_jobs_equal_sql(spark, sf001, odd, job, sql):
    assert assert_same_bag(job(spark, sf001), sf001, sql)
    assert_same_bag(job(spark, odd), odd, sql)


def test_repeated_merges_leave_the_table_as_it_is(spark, sf0001):
    records, root = read_table(configure(spark), sf0001, "student_info"), work_dir(spark, "students")
    early = records.where("updated_at < '2025-03-06'")
    students.merge_student_days(early, root)
    before = sorted(map(str, spark_rows(merged_table(spark, root))))
    students.merge_student_days(early, root)
    assert sorted(map(str, spark_rows(merged_table(spark, root)))) == before
    students.merge_student_days(records, root)
    table = merged_table(spark, root)
    assert table.count() == table.select("id").distinct().count() == records.where("clazz is not null").select("id").distinct().count()
    days = finished_loads(spark, root).select("load").collect()
    assert len(days) == len(set(days))


def test_days_loaded_one_by_one_and_again(spark, sf0001):
    messages, root = read_table(configure(spark), sf0001, "topic_messages"), work_dir(spark, "topics")
    days = [r[0] for r in messages.selectExpr("to_date(msg_ts) AS day").distinct().orderBy("day").collect()]
    rows = []
    for day in [*days, days[-1]]:
        report = spark_rows(ingest.ingest_topics(messages.where(f"to_date(msg_ts) = '{day}'"), root))
        rows = [r for r in rows if r[1] != day] + report
    assert sorted(rows) == sorted(spark_rows(ingest.topic_ingest(spark, sf0001)))
    for name in [*ingest.typed_fields(), "quarantine"]:
        want = sum(r[4] for r in rows) if name == "quarantine" else sum(r[2] for r in rows if r[0] == name)
        assert spark.read.parquet(f"{root}/{name}").count() == want
