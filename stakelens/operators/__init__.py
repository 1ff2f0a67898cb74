"""Transformations that take DataFrames and graphs and return DataFrames.

An edge means that ``srcid`` (the holder) owns the fraction ``ratio`` of ``dstid`` (the company).
A walk follows edges from holder to company and may visit an id more than once. A stake is the
sum of the ratio products over all walks between two ids.
"""
