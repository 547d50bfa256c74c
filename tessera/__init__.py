"""tessera: business metrics over uploaded order spreadsheets, computed with Spark.

Uploaded CSV files become batches of a dataset; each CSV line is stored as a JSON text
keyed by its raw headers. Users map headers onto a fixed set of order, customer and product
fields. The library then

* validates, profiles, sanitises and loads uploaded files (``operators.ingest``),
* normalises stored rows into typed order fields through each batch's mapping
  (``operators.normalize``),
* aggregates in two stages: partial metrics per batch, merged into final metrics per dataset
  (``operators.partials``, ``operators.finals``),
* serves owner-scoped dashboard reads over the final metrics (``operators.reads``),
* answers catalogue questions about datasets, batches, columns and mappings
  (``operators.catalogue``),
* and runs the jobs that keep stored state current (``plans``, ``streaming``).

Every operator takes and returns DataFrames; nothing is collected to the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
