"""clickcast: click prediction for ad-request logs on Spark.

The package cleans raw ad requests with native column rules, encodes nine
request fields as sparse one-hot features, weights the two classes, trains and
tunes a logistic regression with MLlib, reports its quality, and scores new
requests with a saved bundle, in batch or as a stream.

Layout:

* ``functions`` - column rules (``Column -> Column``) and their SQL forms.
* ``sources``   - request schema, JSON-lines parsing, CSV export, table reads.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs over request tables.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
