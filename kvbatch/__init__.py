"""kvbatch: batch jobs over key/value records, built on Spark DataFrames.

The package reads text, compressed text, archives and SequenceFiles; re-keys,
filters, counts and sums records; sorts them partially, totally or by a
secondary order; routes records to several output formats; and answers exact
and closest-key lookups against sorted keyed tables.

Layout:

* ``kvbatch.functions``: column expressions (key/value split, strict integer
  keys, hash parts, brackets, route kinds).
* ``kvbatch.operators``: DataFrame-to-DataFrame operators (positions, sorts,
  lookups, aggregations, sampling, generation, line splitting).
* ``kvbatch.sources``: readers and writers (tables, text, SequenceFiles,
  MapFiles, keyed tables, archives, routed outputs, work folders).
* ``kvbatch.plans``: end-to-end jobs over a folder of input tables.
* ``kvbatch.streaming``: the same jobs run incrementally over landing folders.
"""
