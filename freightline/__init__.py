"""freightline: freight cost analytics on Apache Spark.

Rail and road spreadsheets land as workbooks, are decoded into raw rows that
keep their lineage, and are unified into one fact table of movements. From
that table the library computes cost per load, cost per tonne and capacity
utilisation by lane, carrier and month, ranks cost anomalies by money impact,
flags suspect rows and reconciles totals back to the source files.

Every transformation is a function from DataFrames to a DataFrame; reading and
writing happen at the edges (``freightline.sources`` and ``freightline.plans``).
"""

__version__ = "0.1.0"
