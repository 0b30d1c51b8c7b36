"""Invoice analytics and retrieval on Spark.

The package turns uploaded invoice documents into an invoice table, derives
each customer's plan history and churn status, summarises revenue, answers
tables of business questions and retrieves summary sentences by vector
distance. Every job is a DataFrame transformation that Spark plans and runs
across the cluster.

Layout:

* ``functions``  column expressions (period parsing, text rules, encoders)
* ``sources``    readers and writers (tables, invoice files, CSV, vectors)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      named jobs of ``(spark, root)`` that read the tables under
                 ``root`` and compose operators
* ``streaming``  the same jobs over tables read as streams
"""

__version__ = "0.1.0"
