"""Named queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)``. Where the result can be expressed in plain SQL, an adjacent
constant holds a brute-force DuckDB reference query, and the tests compare the two.
"""
