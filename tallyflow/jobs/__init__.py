"""The statistics office's jobs, built from the operators, sources and sinks.

A report is a function that takes a Spark session and the raw data directory. Reports that write output also
accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
