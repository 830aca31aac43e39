"""Rating analytics and rating prediction on Spark.

The package turns a log of ``(user_id, movie_id, rating, ts)`` events and a
movie catalogue into cleaned features, descriptive reports, reproducible
train/test/validation folds, additive-effect models with tuned shrinkage and
an ALS matrix factorization, all as DataFrame and RDD operations.

Layout:

* ``functions``  column expressions (years, tags, folds, validity rules)
* ``sources``    readers and writers (tables, delivered text, triplets, archives)
* ``operators``  DataFrame-to-DataFrame building blocks (features, splits,
  profiles, quantiles, effects, factorization, merges)
* ``plans``      named jobs that read a table folder and return a result
* ``streaming``  Structured Streaming ingestion of rating deliveries
"""

__version__ = "0.1.0"
