"""The stored merge after changed, added and removed input rows."""

import os
import re
import tempfile
from contrail.plans.merge import Sources


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_departures_are_dealt_out_once_for_both_lookups(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = Sources(spark, sf0001).merge()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert sum(bool(re.match(r"airport#\d+, dataset_year#\d+, (ASPM_LOOKUP_DATE|cast\(DATE)", k)) for k in keys) == 1
