"""offerscope: loyalty-offer analytics on Apache Spark.

Campaign effectiveness reports, quality-control flags and scorecards, lifecycle
migration, what-if scenario scoring and ad-hoc questions over an offer history,
all written as lazy DataFrame transformations of built-in Spark expressions.
"""

__version__ = "0.1.0"
