"""Executor-side Python code for file access and for formats Spark cannot decode.

These modules are pickled by value with each task, so executors do not need this package installed. They
may import each other, but must not import anything else from the package.
"""

from pyspark import cloudpickle

from shelfwatch.sources.tasks import (
    decoding,
    markup,
    markup_ranges,
    pdf,
    ranges,
    storage,
)

for _module in (decoding, markup, markup_ranges, pdf, ranges, storage):
    cloudpickle.register_pickle_by_value(_module)
