"""Built-in jobs for the tables defined in ``modelyard.sources.tables``.

Each job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write models or reports
accept an ``output_dir``; rerunning with the same directory resumes or overwrites that output. If it is omitted,
the job writes to a new folder under the cluster's shared folder.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries, used as an independent test reference.
"""
