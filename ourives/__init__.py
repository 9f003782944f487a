"""Multi-tenant retail ERP analytics on Spark.

The package turns raw ERP source tables (sales movement lines, products,
parties, stock, targets, currency quotes and code tables), each tagged with a
``tenant`` column, into analysis-ready datasets, and writes, publishes and
audits per-tenant snapshots of them.

Layout:

* ``functions``  - column expressions (code keys, trimming, dates, decimals).
* ``operators``  - reusable DataFrame operators (lookups, newest-per-key,
  de-duplication, graph walks).
* ``sources``    - declared schemas, table readers, snapshot and storage I/O.
* ``plans``      - the datasets and the analyses built on them.
* ``jobs``       - multi-tenant build, publish, staging and run-log jobs.
* ``streaming``  - Structured Streaming versions of incremental datasets.
"""

__version__ = "0.1.0"
