"""martlet: learner-platform analytics on Spark.

The library turns raw shop and café order files into reporting marts, checks them,
keeps learner accounts, sessions and saved model edits as keyed tables, and folds the
learner activity log into per-lesson progress, in batch and as a stream.

Everything is a function over DataFrames built from ``pyspark.sql.functions``, so
Catalyst plans and optimises the whole job; only the catalog helpers and the jobs in
``martlet.plans`` and ``martlet.streaming`` touch storage.
"""

__version__ = "0.1.0"
