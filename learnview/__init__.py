"""learnview: Spark jobs for a learning-content catalogue and its web traffic.

The package loads document-store exports (catalogue index, stored versions,
topics, tags, collections, downloads, ratings, registry users and resources)
and raw page views or saved page-view report responses, normalises their ids
and dates, resolves id references to names, and reports what visitors search
for and which learning objects and collections they view.

Every job is a function from DataFrames (or a folder of tables) to a
DataFrame, built from Spark SQL expressions, joins, aggregations and
Structured Streaming, so that the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
