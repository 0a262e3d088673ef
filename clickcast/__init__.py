"""clickcast: click-prediction pipelines for advertising logs on Apache Spark.

Impressions are cleaned, their interest codes decoded against a taxonomy, their
category columns encoded by frequency rank, and the result assembled into
feature vectors for Spark ML classifiers.  Fitted encoders, taxonomy and
classifier are saved together so that scoring sees exactly the training
encoding.  Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; see README.md for the list of jobs.
"""

__all__ = ["schema"]
