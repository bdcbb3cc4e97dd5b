"""Spark jobs that keep an address dimension keyed by Brazilian postal code (CEP).

The library turns dirty postal-code columns into a clean set of 8-digit codes,
finds the codes not seen before, resolves them against recorded address-directory
and geocoder responses, and loads the results into an insert-only address
dimension and a reject table.  Every step is a DataFrame-to-DataFrame function,
so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (normalising codes, parsing responses, ...)
* ``sources``   - readers and insert-if-absent writers of the tables
* ``operators`` - single relational steps (exclusions, lookups, batches, audits)
* ``plans``     - end-to-end jobs composed of the operators
* ``streaming`` - Structured Streaming versions of discovery and loading
"""

__version__ = "0.1.0"
