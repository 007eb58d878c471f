"""adpulse: mobile-advertising log analytics on Spark.

Reports, geo-enrichment, audience tagging and identity resolution over one
ad-event log, each written as DataFrame transformations that Spark plans,
partitions and shuffles. See README.md for the job list.
"""

__version__ = "0.1.0"
