"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

A data directory contains Parquet tables named `<table>.parquet`: a warehouse snapshot
(`stored_*`), the next source batch as strings (`raw_*`), and the lines of delivered files
(`source_lines`). Jobs read only the tables they need and never modify the directory. Load jobs
run against a copy of the snapshot in scratch space and read their results back from that copy.
"""
