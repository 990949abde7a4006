"""counterdesk: customer-service analytics for an online clothing shop, on Spark.

Every operator takes DataFrames (tables or streams of orders, products,
chat turns, browse requests, commands) and returns a DataFrame, so a whole
day of chat traffic is answered set-at-a-time instead of one message at a
time.  Sub-packages:

* ``sources``   -- fixed-schema readers and the CSV snapshot writer
* ``functions`` -- column expressions (date text, price phrases, tokens, ...)
* ``operators`` -- the catalogue, tier, order, command, intent and dialog jobs
* ``plans``     -- end-to-end jobs that read a data folder and run operators
* ``streaming`` -- Structured Streaming versions of the intake and dialog jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

# Functions that run in Python workers (pandas UDFs, grouped-map steps) are
# shipped by value, so executors need no separate install of this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
