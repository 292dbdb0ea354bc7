"""Jobs: each reads stored tables from a data folder and returns one result.

Every job takes ``(spark, data_dir, **parameters)``. Jobs that must persist a
table write it under a fresh folder below the session's checkpoint root and
return the table as read back.
"""
