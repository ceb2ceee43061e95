"""Weather-observation analytics on Spark.

Landed observation lines go through one reader (:mod:`weathervane.sources.observations`)
into period means, trend labels, reports, station summaries, landing checks,
current readings and climate regimes.  Each query in :mod:`weathervane.plans`
is a function ``(spark, data_dir) -> DataFrame``; the building blocks are in
:mod:`weathervane.operators` and :mod:`weathervane.functions`, and the
continuous versions in :mod:`weathervane.streaming`.
"""
