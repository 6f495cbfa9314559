"""DuckDB reference queries that independently validate the Spark upsert of the update feed."""

LATEST_ORDER_VERSIONS = """
SELECT * FROM order_updates WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, update_id DESC) = 1
"""

MERGED_ORDERS = f"""
SELECT * FROM market_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM ({LATEST_ORDER_VERSIONS})
"""
