"""crowdledger: turn crowd-typed transcriptions of scanned campaign-finance tables
into a trusted ledger, as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions: answer cleaning, ROC dates, title parsing;
* ``sources`` - readers and writers for exports, stage tables and CSV files;
* ``operators`` - table-level jobs: ingest, dimensions, validation, voting,
  reliability, tie-break, ledger and reports;
* ``plans`` - composed jobs: the voting profiles, the end-to-end pipeline and the
  merge of a later export;
* ``streaming`` - the same jobs over a streamed export;
* ``jobs`` - one function per named query, taking ``(spark, data_dir)``.
"""
