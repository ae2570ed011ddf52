"""Models trained on the tick archive with Spark ML."""
