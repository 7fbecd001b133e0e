"""Ready-made jobs.  Each takes a session and the folder holding the feed tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that deliver output write it under ``keyflow.session.run_dir`` and return
the delivered rows read back."""
