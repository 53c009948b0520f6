"""Operators for preparing text corpora: filtering, joining, labelling, mixing and encoding documents."""

import sys

from pyspark import cloudpickle

# Executors get the operators' task code with each job, so only the driver needs this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
