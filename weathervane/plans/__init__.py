"""One function per query, taking ``(spark, data_dir)``, with the reference SQL that states its result."""
