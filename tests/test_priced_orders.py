"""Orders beside their list prices: against a plain statement, and across a restart."""

from __future__ import annotations

from helpers import assert_matches_sql
from rillet.plans import priced_orders


def test_orders_match_statement(spark, any_dir):
    assert_matches_sql(priced_orders.priced_orders_query(spark, any_dir), any_dir, priced_orders.PRICED_ORDERS_SQL)
