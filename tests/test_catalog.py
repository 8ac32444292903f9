import pytest
from conftest import assert_same_bag

from chronoframe.plans import catalog as c

CASES = [
    (c.managed_sensor_table, c.MANAGED_SENSOR_TABLE_SQL),
    (c.partitioned_sensor_table, c.PARTITIONED_SENSOR_TABLE_SQL),
    (c.stored_view_ops, c.STORED_VIEW_OPS_SQL),
    (c.named_function_ops, c.NAMED_FUNCTION_OPS_SQL),
    (c.behavior_insert_into, c.BEHAVIOR_INSERT_INTO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_expected_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert assert_same_bag(job(spark, base), base, sql) > 0


def test_managed_table_format_and_properties(spark, sf0001):
    df = c.managed_sensor_table(spark, sf0001)
    name = [t for t in spark.catalog.listTables(c.DATABASE) if t.name.startswith("sensor_readings_")][0]
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {c.DATABASE}.{name.name}").collect()}
    assert desc.get("Provider", "").lower() == "orc"
    assert desc.get("Comment") == "water-level readings"
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {c.DATABASE}.{name.name}").collect()}
    assert props.get("feed") == "sensor_readings"
    assert df.count() > 0


def test_month_query_prunes_partitions(spark, sf0001, capsys):
    c.partitioned_sensor_table(spark, sf0001)
    tables = [t.name for t in spark.catalog.listTables(c.DATABASE) if t.name.startswith("readings_by_month_")]
    spark.table(f"{c.DATABASE}.{tables[0]}").where("year = 2025 AND month = 3").explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
