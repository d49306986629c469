"""featureworks: Spark-native feature engineering and model-evaluation jobs.

Every operator takes and returns DataFrames and is expressed with Spark SQL
expressions, windows, joins and aggregations so that Catalyst plans it and the
work is spread over the cluster.  ``plans`` holds whole jobs that read the raw
tables from a folder and return a result DataFrame.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
