"""zestline: a Spark-native load and analytics library for a flavour business.

Dated CSV deliveries (sales, customers, recipes, ingredients and their suppliers)
land in bronze tables with their lineage, are typed and deduplicated into
pre-silver tables, maintained as silver tables (snapshots, a keyed sales fact and
a type-2 customer history) and answered by gold reports, profiles and data
checks. Every step is a DataFrame function, so Catalyst plans it and the
executors run it; only file-level metadata ever reaches the Spark driver.

Packages:

* ``functions``  column expressions: text parsing, calendar truncation, comparisons
* ``operators``  reusable table operators: dedup, upsert, history, profiles, checks
* ``sources``    table folders, the lake the jobs write to, landing files, JDBC
* ``plans``      the business logic: cleaning rules, gold reports, further analyses
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       entry points that take a session and a folder of tables
"""

__version__ = "0.2.0"
