"""Training, saving, scoring and explaining podium classifiers with ``pyspark.ml``."""
