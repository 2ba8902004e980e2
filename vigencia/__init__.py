"""vigencia: period reporting over effective-dated tables, on Spark.

The library loads the twelve tables of a waste-collection warehouse extract,
resolves restated population facts to their latest version, joins them to the
contracts, activities, municipalities and providers valid for a reporting
period, and allocates the population to operators and joint-venture members by
percentage share. Every step is a function from DataFrames to a DataFrame, so
Catalyst plans the whole report as one query.
"""

import sys

from pyspark import cloudpickle

from vigencia.period import Period

# Python functions sent to executors (the few vectorized UDFs) are pickled by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Period"]
