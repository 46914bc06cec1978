"""Models trained on order data. Features are built and scored in Spark, never collected."""
