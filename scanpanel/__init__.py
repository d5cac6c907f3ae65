"""Spark-native retail scanner analytics for demand estimation.

The package turns weekly supermarket movement data, a UPC attribute file,
store traffic and demographics, and the word boxes of laboratory reports into
a product-by-market panel, builds instruments, fits logit, nested-logit and
random-coefficient demand models, and evaluates price elasticities and product
policies.  Every step whose work grows with the data is a Spark DataFrame plan.

Layout
------
``sources``    declared schemas, readers and writers
``functions``  ``Column`` builders (UPC codes, text rules, flags, calendars)
``operators``  ``DataFrame -> DataFrame`` building blocks
``models``     distributed estimators (OLS, 2SLS, GMM for mixed logit)
``streaming``  incremental movement upserts and running store-week sales
``plans``      end-to-end jobs that read a folder of tables and return results
"""

__all__ = ["session"]
