"""eventide: a PySpark engine for e-commerce clickstream events.

It validates click, view and purchase events, stores them in day-partitioned
tables, keeps per-minute view, revenue and conversion rollups that absorb late
data, ranks the most viewed products over a trailing period and turns service
request logs and scraped counters into request rates and latency percentiles.

Operators are plain ``DataFrame -> DataFrame`` functions shared by batch jobs
(``eventide.plans``) and Structured Streaming jobs (``eventide.streaming``).
"""

from eventide.session import ship_code as _ship_code

_ship_code()

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
