"""Column expressions built as Spark SQL strings.

A wide table needs hundreds of expression nodes. A SQL string sends them to the JVM in a single call, whereas
``Column`` objects need one call per node. All expressions use built-in functions, with no Python UDFs.
"""
