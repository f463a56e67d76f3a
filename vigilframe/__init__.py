"""Drug-safety line listings to evidence-backed periodic reports, as Spark jobs.

The few functions that run in Python workers (file readers, a caller's text generator,
per-partition summaries) are pickled by value, so executors need Spark's Python, pandas
and pyarrow but not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
