"""DuckDB reference query that fully rebuilds the snapshot to independently validate a refresh."""

from holdfast.plans.ingestion_sql import MERGED_ORDERS
from holdfast.plans.snapshots_sql import build_snapshot_query
from holdfast.schema import FEATURES

_CUTOFF = "SELECT max(order_date) - INTERVAL 60 DAY AS cutoff FROM merged"

REFRESHED_SNAPSHOT = f"""
WITH merged AS MATERIALIZED ({MERGED_ORDERS})
SELECT customer_id, {", ".join(FEATURES)}, churn FROM ({build_snapshot_query(_CUTOFF, "merged")})
"""
