"""tunestack: dimensional ETL and listening analytics for a music service, on Spark.

The package turns a song catalog and the app's activity logs into two star
schemas (an incremental one built by key-merge rules and a staged one built in
bulk from staging tables), three query-shaped serving tables, audit reports and
listening analytics.  Every job is a DataFrame plan; I/O happens only at the
edges (``sources`` and ``sinks``).

Layout:

* ``schemas``    -- column layouts of the raw inputs and of every target table.
* ``sources``    -- readers for the raw tables, JSON/CSV file trees and raw lines.
* ``sinks``      -- CSV export, clustered table writes, namespace reset.
* ``functions``  -- scalar column expressions (calendar parts, event identity).
* ``operators``  -- reusable DataFrame operators (dense keys, merges, top-k,
                    PageRank, Jaccard neighbours, data-quality checks).
* ``plans``      -- the star, serving, audit and analytics jobs.
* ``streaming``  -- Structured Streaming versions of the incremental loads.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
