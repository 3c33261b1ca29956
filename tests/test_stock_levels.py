"""Stock levels from stored daily sums, and quantities near the INT range."""

import datetime as dt

from pyspark.sql import functions as F

from partsflow.operators.analytics import daily_changes, stock_level_series
from partsflow.plans import analytics
from partsflow.sources import read_table


def test_levels_agree_with_the_usage_report(spark, root_small):
    ledger, products = read_table(spark, root_small, "stock_history"), read_table(spark, root_small, "products")
    as_of = dt.date(2024, 12, 31)
    changes = daily_changes(ledger).where(F.col("day") <= F.lit(as_of))
    levels = {(r.name, r.day): r.level for r in stock_level_series(products, changes).collect()}
    report = {(r.name, r.day): r.ledger_level for r in analytics.usage_analytics(spark, root_small, as_of=as_of).collect()}
    both = levels.keys() & report.keys()
    assert both and all(levels[k] == report[k] for k in both)
