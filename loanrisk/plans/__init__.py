"""End-to-end jobs.

Each public function takes ``(spark, tables)`` where ``tables`` is the folder
holding the input Parquet tables, and returns a DataFrame.  Jobs that must also
persist results write them under the session's shared folder
(:func:`loanrisk.session.new_output_dir`).
"""
