"""End-to-end jobs over the plant tables, one function per job.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns its result DataFrame.  Where a job's result can be stated
in plain SQL, the SQL sits beside it as a constant; the tests compare both.
"""
