"""strata: a Spark-native medallion warehouse for CRM and ERP sales extracts.

The package turns raw customer, product and sales extracts into a typed
bronze layer, a cleansed silver layer and a gold star schema, and audits
the result with reusable data-quality checks.  Every step is a plain
function over DataFrames or Columns built from Spark's own expressions, so
Catalyst plans the work and the same code runs on a laptop or a cluster.

Sub-packages:

* ``functions`` - Column expressions: trimming, code decoding, key repair,
  integer dates and measure repair.
* ``operators`` - DataFrame operators: de-duplication, validity ranges,
  dense surrogate keys, lookups, quality checks, sketches and baskets.
* ``sources`` - declared schemas, extract readers, the parser for delivered
  CSV lines and the versioned warehouse store.
* ``plans`` - the warehouse itself: silver and gold tables, checks,
  reports, analytics and the load jobs.
* ``streaming`` - Structured Streaming ingestion of delivered files.
"""

__version__ = "0.1.0"
