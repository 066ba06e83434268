"""Ad hoc SQL over the warehouse with bound parameters.

Parameters are bound by Spark (``spark.sql(text, args=...)``), never spliced
into the query text, so a value holding a quote cannot change the query.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.warehouse import Warehouse

# A daily summary of one asset: the kind of question ad hoc SQL answers.
DAILY_ASSET_SUMMARY = """
SELECT c.coin_id, t.date AS day, count(*) AS points,
       min(f.price_usd) AS low_usd, max(f.price_usd) AS high_usd,
       max_by(f.price_usd, t.timestamp) AS close_usd
FROM crypto_prices f
JOIN coins c ON c.coin_key = f.coin_key
JOIN time_intervals t ON t.time_key = f.time_key
WHERE c.coin_id = :coin_id
GROUP BY c.coin_id, t.date
"""


def run_sql(spark: SparkSession, wh: Warehouse, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL against the warehouse tables (``coins``, ``time_intervals``, ``crypto_prices``)."""
    wh.register()
    return spark.sql(text, args=args or {})
