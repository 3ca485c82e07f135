"""tillroll: a PySpark retail analytics engine.

It turns messy, flat exports of invoice lines into validated customer, product,
invoice and line tables, and reports on data quality, revenue, products,
customers and cancellations.  Every step is a ``DataFrame -> DataFrame``
function built from native Spark expressions, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
