"""handsetiq: subscriber analytics for a mobile operator, built on Spark DataFrames.

The package ingests monthly subscriber files, a scraped handset catalogue and
call-detail-record logs; maintains a current-profile table and a usage history;
builds monthly feature tables with a handset-change label; trains, scores and
evaluates boosted-tree models; and analyses the call graph.

Layout:
  functions/  Column -> Column expressions (code tables, month arithmetic, CDR fields)
  sources/    readers and writers (Parquet tables, CSV, text logs, LIBSVM, JDBC)
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-to-run jobs of the form job(spark, base_dir) -> DataFrame
  streaming/  Structured Streaming versions of the ingest and log jobs
"""

__version__ = "0.1.0"
