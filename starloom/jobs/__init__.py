"""Ready-made jobs on the order star.

Each takes a session and ``data_dir`` and returns a DataFrame. ``data_dir`` is a warehouse or a
folder of ``<table>.parquet`` tables, and is never altered. Jobs that write also take
``output_dir``, which defaults to a new folder in the cluster's shared folder.

Beside each module, ``<module>_sql.py`` states the same results in DuckDB's SQL, as plainly as
possible and with no regard for scale. The tests hold the jobs to it.
"""
