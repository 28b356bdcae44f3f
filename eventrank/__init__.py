"""eventrank: rank the actors of large "who did what to whom" event logs on Spark.

The library reads event records from warehouse tables, daily tab-separated
export files, zip archives and JSON connector records; selects them by date and
event code; turns them into weighted directed country graphs; scores every
country with PageRank; and compares, labels and stores the rankings.

Every operator is a plain function from DataFrame to DataFrame, so they compose
with ``DataFrame.transform``.  Jobs in ``eventrank.plans`` take a SparkSession and
the folder that holds the input tables.
"""

__version__ = "0.1.0"
