"""End-to-end jobs, one function per job taking ``(spark, base_dir)``."""
