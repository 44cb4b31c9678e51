"""roost: a Spark warehouse for monthly short-stay rental listing extracts.

The package turns raw monthly listing deliveries and census/geography lookups into
landing, silver and gold (star schema) tables, monthly marts and analytical reports.
Every job is a composition of DataFrame operations, planned by Catalyst and run on
the executors; table data never passes through the driver.

Layout:
    schemas      column lists, Spark types and census measure names
    functions    column expressions: cleaning, parsing, measures, hashed keys
    sources      readers for raw extracts and lookups, table sinks
    operators    generic relational building blocks (joins, aggregates, history)
    plans        the warehouse models: landing, silver, star, marts, reports
    streaming    incremental ingestion of deliveries with Structured Streaming
    jobs         one entry per published result, taking (spark, source_dir)
"""

__version__ = "0.1.0"
