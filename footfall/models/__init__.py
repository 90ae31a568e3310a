"""Models trained on the logs. Each has a training function that takes ``(spark, data_dir)``."""
