"""Operators that prepare text for language-model training: quality rules, line and
near-duplicate removal, benchmark decontamination, URL rules, language evidence, WARC
archives, byte-level BPE, quotation linking and balanced sharding.

Functions that run inside Python workers travel with the job, so executors need the
third-party packages they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
