"""Built-in jobs over a folder of input tables, each a function of ``(spark, data_dir)``.

Jobs that write output also accept a ``work_dir``, which defaults to a new folder under the
session's shared folder. Where a result can be expressed in plain SQL, the sibling ``<topic>_sql``
module contains a DuckDB reference query, and the tests compare the two.
"""
