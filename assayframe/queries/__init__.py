"""Predefined queries over a folder of source tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data accept an
optional `output` path, which defaults to a new folder in scratch space.

Each module has a companion `<module>_sql.py` with independent reference implementations in
DuckDB SQL, and the tests compare the results of the two.
"""
