"""Ready-made jobs over a data folder. Each ``name(spark, base)`` returns the job's result frame;
``run_*`` functions also write the job's output files."""
