"""Credit-risk feature and label store on Apache Spark.

Monthly loan, clickstream and customer snapshots are ingested raw (bronze), typed and cleaned (silver)
and transformed into point-in-time features and default labels (gold). See ``loanlake.plans`` for that pipeline;
the other packages handle corrections, monitoring and model training.
"""

__version__ = "0.1.0"
