"""Builders for Spark SQL expressions that run entirely in the JVM.

They take and return SQL strings for `selectExpr`, `where` and `expr`. SQL strings also work inside array lambdas
and need a single Py4J call, whereas a tree of Column objects needs several calls per node.
"""
