"""Machine learning on the features: principal components, clustering, nearest neighbours and classification.

Each data point is a row with an array column ``vector``. Models are small and fixed in size; everything
that scales with the data stays in Spark.
"""
