"""gridlock: Spark jobs for city traffic-incident analytics.

The package validates and cleans raw incident exports, derives point-in-time
temporal, spatial and text features, reports workloads and trends, finds
density hotspots, suggests diversion corridors from historical co-occurrence,
and trains, evaluates and batch-scores models for priority, road closure and
clearance time. Every job is a DataFrame plan; nothing is collected to the
Spark driver.
"""

__version__ = "0.1.0"
