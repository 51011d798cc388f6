"""Jobs over ``lineitem``, which has no unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.diff import Comparison
from parity.operators.profile import key_profile
from parity.plans.common import load
from parity.plans.staff import key_profile_sql
from parity.session import materialize_spread

LINE_KEY = ["l_orderkey", "l_linenumber"]


def lineitem_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shows that (l_orderkey, l_linenumber) does not identify lineitem rows."""
    return key_profile(load(spark, folder, "lineitem"), LINE_KEY)


LINEITEM_KEY_PROFILE_SQL = key_profile_sql("lineitem", LINE_KEY)


def per_line(df: DataFrame) -> DataFrame:
    """One row per (l_orderkey, l_linenumber): ``n`` rows and their quantity total to two places."""
    return df.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"),
                                     F.round(F.sum("l_quantity"), 2).alias("quantity"))


def aggregated_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Keys to insert, update or delete after reducing each side to one row per line key.

    A table without a unique key is compared by what it holds per key: the
    number of rows and the quantity total. Partial aggregation makes this one
    narrow shuffle per side, whatever the repeats. The number of tasks follows the
    rows, since nearly every row has a key of its own.
    """
    found = Comparison(per_line(source), per_line(target), LINE_KEY).diff.select(*LINE_KEY, "op")
    return materialize_spread(found, max(source.count(), target.count()))
