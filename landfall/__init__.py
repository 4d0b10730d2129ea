"""landfall: a Spark warehouse loader for an online shop's landing files.

Arriving customer, product and order files are checked against their entity's
load contract, appended once to an append-only raw layer, merged incrementally
into cleaned current-state tables and loaded into a surrogate-keyed star schema,
with audit tables, a claim ledger and load notifications along the way.

Subpackages:

- ``functions``: column expressions (date and money parsing, text
  standardisation, file-name parsing, load-notice codecs).
- ``sources``: the landing tables, CSV exports and the on-disk warehouse.
- ``operators``: DataFrame-to-DataFrame steps (validation, coercion,
  incremental merges, surrogate keys, claims, audits).
- ``plans``: end-to-end batch jobs and the reports that read their tables.
- ``streaming``: Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
