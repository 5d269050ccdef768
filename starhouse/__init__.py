"""starhouse: a Spark-native dimensional warehouse for local-business review feeds.

Raw JSON-lines feeds of businesses, users, reviews, tips and check-ins are staged
into typed tables, then shaped into a star schema (location, business, category,
user and hourly calendar dimensions, a category bridge and review, tip and
check-in facts).  Every step is a DataFrame transformation, so Catalyst plans it
and the work spreads over the cluster.

Subpackages:

* ``functions``  - column expressions shared by all jobs (parsing, rounding, keys).
* ``sources``    - readers and writers: typed feeds, raw JSON lines, CSV, JDBC.
* ``operators``  - reusable relational building blocks (latest version per key,
  dense surrogate keys, size-checked lookups, integrity checks, graph iteration).
* ``plans``      - the warehouse model, reports and end-to-end jobs.
* ``streaming``  - Structured Streaming versions of the ingest and fact jobs.
"""

__version__ = "0.1.0"
