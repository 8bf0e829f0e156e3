"""Reusable DataFrame operators the jobs are composed of.

* ``skew``: find hot keys (with a proven size bound) and split them off so one
  key never lands in a single task.
* ``latest``: rows carrying each key's greatest value, ties kept; current
  version per key.
* ``bands``: the fourteen score bands, zero-filled band counts and the band
  range join.
* ``checks``: distinct-key counts, reconciliation and key coverage.
* ``reshape``: conform to a declared column list, fill, stamp a batch time.
* ``graph``: connected components over shared values.
* ``quantiles``: exact medians per group without ordering a whole group.
* ``sequence``: the previous value in order per key, heavy keys in range slices.
"""
