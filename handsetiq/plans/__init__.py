"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

``subscribers``  catalogue, ingest, profiles, features and usage reports
``cdr``          call-record log splitting, volumes and the call graph
``scoring``      evaluation of deployed-model scores
``modeling``     training matrices, boosted-tree models, scoring and AUC
``ingest``       the durable store of usage, quarantine and profiles
``landing``      folders of CSV files and logs into stored tables
"""
