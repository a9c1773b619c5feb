"""End-to-end jobs of the three workloads, each a function of ``(spark, data_dir)``."""
