"""lakezones: a PySpark library for a three-zone (raw, silver, gold) data lake.

Raw holds CSV as it lands, silver holds typed Parquet, gold holds Parquet
partitioned by a key.  The library loads between the zones, guards the
overwrites, and profiles, samples and analyses what the zones hold.  Every
function builds DataFrame plans and leaves execution to Spark.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "sinks",
    "sources",
    "streaming",
]
