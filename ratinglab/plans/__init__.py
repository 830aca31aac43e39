"""Named jobs. Each takes ``(spark, source_dir)``, reads the tables found there
and returns a DataFrame; jobs whose purpose includes storing a result also
write it under the warehouse folder (see ``ratinglab.workspace``)."""
