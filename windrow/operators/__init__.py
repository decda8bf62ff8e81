"""DataFrame transformations.

Unless documented otherwise, inputs use the record schema from ``sources.schemas``, times are
epoch milliseconds, and late and duplicate records are processed like any other record.
"""
