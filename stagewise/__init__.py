"""stagewise: clickstream funnel analytics on Apache Spark.

The library loads raw e-commerce events, cleans them into one analysis
table and computes funnel, drop-off, segment, trend, revenue and value
reports from it. Every operator takes and returns a Spark DataFrame and is
built from Spark's own relational operators, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans partial aggregation.
"""

from stagewise.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
