"""Jobs over the property, mall-customer and flower-measurement tables.

Each public function whose signature is ``(spark, tables_dir)`` is a complete
job: it reads the tables from ``tables_dir`` and returns its result DataFrame.
"""
