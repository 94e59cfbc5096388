"""Operators for preparing text corpora: near-duplicate detection, quality
filtering, personal-data spans, tokenisation, sequence packing, exact vector
search, web-archive revisits and licence scans.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this subpackage imports it.
"""
