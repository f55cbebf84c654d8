"""encore: a Spark-native loader and star-schema builder for music-streaming activity logs.

Raw app-event logs and a song catalog arrive as JSON lines in object storage. encore stages
them with field-level error reporting, matches plays to catalog entries, builds a fact table
with user, song, artist and time dimensions, and serves play reports, audits and profiles of
the raw data. Every step is a DataFrame or Spark SQL plan so that it scales with the cluster.
"""

__version__ = "0.1.0"
