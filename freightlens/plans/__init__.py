"""Jobs: operators wired to the source tables found under a base folder.

Every job takes ``(spark, base)``, where ``base`` holds one Parquet table
per source extract, reads the tables it needs under their fixed schemas and
returns a DataFrame.  Jobs that load tables write them under the session's
shared checkpoint folder and return what they wrote, read back.
"""
