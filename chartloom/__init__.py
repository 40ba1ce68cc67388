"""Loading, auditing and analysing longitudinal health records on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for numbers, timestamps, sizes and CSV fields.
- ``operators``: DataFrame transformations that take column names as parameters.
- ``sources``: readers for typed tables and CSV exports, and writers for output tables.
- ``plans``: batch jobs over patients, encounters and observations.
- ``streaming``: jobs that update results incrementally as data arrives.
"""
