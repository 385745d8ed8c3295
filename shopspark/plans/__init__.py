"""End-to-end jobs over a directory of shop tables.

Each job takes ``(spark, root)`` where ``root`` holds the shop tables as
``{root}/{table}.parquet``, plus keyword parameters, and returns a DataFrame.
Jobs that publish tables write them under a fresh folder of the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) unless an output folder
is passed.
"""
