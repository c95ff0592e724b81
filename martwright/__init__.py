"""martwright: a Spark-native library for building and maintaining a retail sales mart.

The package is organised by role:

* ``sources``   - reading operational extracts, the raw (bronze) layer, the warehouse
                  folder that holds every written layer, conformed appends and the run log.
* ``functions`` - column expressions: cleaning, record hashes, money arithmetic, measures.
* ``operators`` - reusable DataFrame -> DataFrame operators: cleansing, promotion matching,
                  dense surrogate keys, dimensions, upserts and slowly changing dimensions,
                  quality rules, star queries and physical layout.
* ``plans``     - the retail mart composed from the operators: the initial load, the
                  incremental refresh, quality audit, reports and row-level corrections.
* ``streaming`` - Structured Streaming variants of raw ingestion and a running daily report.
"""

from martwright.context import RunContext

__all__ = ["RunContext"]
