"""Model training and scoring on fleet data.

Spark aggregates the rows into counts or sums. When a final step runs outside Spark, its input size is bounded by
the model and does not depend on the data volume.
"""
