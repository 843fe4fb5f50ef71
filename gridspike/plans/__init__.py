"""Jobs: each reads the tables under a folder and runs one operator chain.

Every job takes ``(spark, root)`` where ``root`` is a folder of
``<table>.parquet`` tables, and returns a DataFrame (lazy unless the job has to
write, as loads and training do).
"""
