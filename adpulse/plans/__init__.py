"""Ready-made reports and jobs over a folder of stored tables.

Each function takes ``(spark, data_dir)`` -- the folder holding
``<table>.parquet`` -- reads the tables it needs with their schemas and returns
the result DataFrame.  Parameters come from :mod:`adpulse.plans.params`.
"""
