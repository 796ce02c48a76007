"""finishline: a Spark warehouse builder for road-race listings.

Landed listing pages are cut per crawl, parsed into event cards, validated,
deduplicated against the stored warehouse and loaded into a seven-table
snowflake schema (state, city, date, event, modality, category, result).
Every step is a DataFrame -> DataFrame function; see the subpackages:

* ``sources``    -- reading landed pages, the stored warehouse, JDBC sync
* ``functions``  -- column expressions and the small per-page HTML helper
* ``operators``  -- crawl cut-off, card extraction, validation, load, audit,
                    result loading and reports
* ``plans``      -- whole jobs over a folder of tables
* ``streaming``  -- incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
