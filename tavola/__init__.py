"""tavola: business analytics for a food business, its clothing shop and an
audience-segment panel, written as Spark DataFrame jobs.

Layers:

* ``tavola.sources``   - declared schemas, snapshot readers, landing-zone readers.
* ``tavola.functions`` - column expressions (status tests, calendar labels, exact rounding).
* ``tavola.operators`` - reusable relational building blocks (latest version per key,
  top-k, as-of joins, shares, histograms, state transitions, bill-of-materials rollups).
* ``tavola.plans``     - one function per analysis, grouped by business domain.
* ``tavola.jobs``      - batch jobs that write tables (current orders, validated lines, ...).
* ``tavola.streaming`` - Structured Streaming jobs over the same tables.
* ``tavola.models``    - scoring models trained with Spark ML.
"""

__version__ = "0.1.0"
