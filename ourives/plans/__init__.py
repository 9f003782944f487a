"""Datasets and the analyses built on them.

Each plan is a pure function from :class:`ourives.sources.tables.SourceTables`
(or from another plan's DataFrame) to a lazy DataFrame carrying ``tenant``;
nothing is collected. The ``*_query(spark, folder)`` wrappers read the source
tables from a folder of Parquet tables and return the plan.
"""
