"""Feature preparation, classifiers, evaluation and experiment tracking on Spark ML."""
