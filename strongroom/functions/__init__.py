"""SQL expression strings for ``selectExpr`` and ``where``, using built-in Spark functions.

Strings are cheap to compose, whereas every ``Column`` operation is a round trip to the JVM. A load
reads about 200 typed columns, and building them with the ``Column`` API would take longer than
running a small micro-batch.
"""
