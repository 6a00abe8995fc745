"""DataFrame transformations.

Most are lazy and only build a query plan. Those that iterate or reuse an intermediate result materialize it
under ``spark.checkpoint.dir``, so they trigger Spark jobs when called.
"""
