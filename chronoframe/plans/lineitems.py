"""Aggregate functions over order line items (``lineitem``)."""


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.session import configure
from chronoframe.sources.tables import read_table


def weighted_average(value: Column, weight: Column) -> Column:
    """``sum(value * weight) / sum(weight)`` as a double; null when the weight sum is 0.

    A plain column aggregate: both sums are computed map-side, so it scales
    like ``sum``.
    """
    total = F.sum(value.cast("double") * weight.cast("double"))
    weights = F.sum(weight.cast("double"))
    return F.when(weights != 0, total / weights)


def register_weighted_average(spark: SparkSession, name: str = "weighted_avg"):
    """Register a ``weighted_avg(value, weight)`` aggregate for SQL queries.

    It is a grouped-aggregate pandas UDF: Arrow batches per group, no
    per-row Python.
    """
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def weighted_avg(v: pd.Series, w: pd.Series) -> float:
        ok = v.notna() & w.notna()
        wsum = float(w[ok].sum())
        return float((v[ok] * w[ok]).sum()) / wsum if wsum != 0 else None

    spark.udf.register(name, weighted_avg)


def weighted_average_price(spark: SparkSession, base: str) -> DataFrame:
    """Quantity-weighted average extended price per return flag."""
    configure(spark)
    items = read_table(spark, base, "lineitem").where(
        F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull()
    )
    return items.groupBy("l_returnflag").agg(
        weighted_average(F.col("l_extendedprice"), F.col("l_quantity")).alias("weighted_price")
    )


WEIGHTED_AVERAGE_PRICE_SQL = """
SELECT l_returnflag, CASE WHEN sum(l_quantity) <> 0 THEN sum(l_extendedprice * l_quantity) / sum(l_quantity) END
       AS weighted_price
FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL GROUP BY l_returnflag
"""
