"""feedwright: recurring XML feeds turned into keyed, versioned, analysis-ready tables on Spark.

Layers:

* ``sources``    -- read landed documents and load tables; shred XML documents into records.
* ``functions``  -- column expressions: surrogate keys, text clean-up, classification rules.
* ``operators``  -- DataFrame -> DataFrame building blocks: type-2 history, quality checks,
                    lookup joins, connected components.
* ``plans``      -- the court-docket application composed from the above: feed loads,
                    warehouse (histories, staging views, marts) and reports.
* ``streaming``  -- the same loads driven by Structured Streaming as documents land.
"""

__version__ = "0.1.0"
