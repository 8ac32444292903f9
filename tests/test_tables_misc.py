import re

import pytest
from conftest import  spark_rows

from chronoframe.plans import  lineitems


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_ws_split(content):
    if content == "":
        return [""]
    toks = re.split(r"[ \t\n\x0b\f\r]+", content)
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def test_registered_weighted_average(spark, sf001):
    from chronoframe.sources.tables import read_table

    lineitems.register_weighted_average(spark)
    read_table(spark, sf001, "lineitem").where("l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL") \
        .createOrReplaceTempView("li")
    got = dict(spark_rows(spark.sql("SELECT l_returnflag, weighted_avg(l_extendedprice, l_quantity) FROM li GROUP BY 1")))
    want = dict(spark_rows(lineitems.weighted_average_price(spark, sf001)))
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * abs(want[k]) for k in want)
