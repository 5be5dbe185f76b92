"""Column expressions, and the HTML parser that the page extractors run on executors.

The expressions take column names or SQL expressions. Each is passed to Spark as one SQL string,
which is far cheaper to build than a tree of `Column` calls; streams rebuild them every micro-batch.
"""
