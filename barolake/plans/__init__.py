"""Built-in jobs. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

Jobs that write tables put them under ``base`` if it is given, and otherwise in a new lake in the
cluster's shared directory. Replays always use a new lake. Streaming jobs run until the whole
snapshot has been consumed.

Most jobs have a matching ``*_SQL`` constant: a minimal DuckDB reference query that the tests
compare the job's output against.
"""
