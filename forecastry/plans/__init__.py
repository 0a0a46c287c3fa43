"""End-to-end jobs.  Each ``*(spark, tables_dir, ...)`` function reads the
tables under ``tables_dir`` and returns the job's result DataFrame; the ones
that write keep their store in a fresh folder under the cluster's shared
checkpoint folder unless a store root is given."""
