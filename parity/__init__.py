"""parity: keyed comparison and repair of two large tables on Spark.

Given a source (the system of record) and a target (a replica that drifts), the
library narrows the comparison by key range, row filter and ignored columns,
checksums key ranges ("chunks") to show where the two differ, classifies each
differing key as insert, update or delete, and turns that change set into a
repaired table or a reviewable SQL script.

Every operator takes and returns DataFrames and is built from Spark's built-in
expressions, so Catalyst prunes columns, pushes filters into the scan and
partitions the work.
"""

from parity.operators.diff import Comparison, row_diff
from parity.operators.chunks import plan_chunks
from parity.sources.pair import align_to_source, read_pair

__all__ = ["Comparison", "row_diff", "plan_chunks", "align_to_source", "read_pair"]
