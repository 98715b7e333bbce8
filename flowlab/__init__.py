"""flowlab: Spark-native labelling, cleaning, evaluation and triage of network-flow tables.

Every operator is a DataFrame-to-DataFrame function built from native Spark
expressions. Jobs read Parquet tables (flows, capture manifest, attack
taxonomy, saved feature lists, checksum lists, capture blobs, detector outputs
and raw packets) from a folder given as an argument.
"""

__version__ = "0.1.0"
