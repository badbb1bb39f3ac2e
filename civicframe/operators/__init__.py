"""Table operators: ``DataFrame -> DataFrame`` building blocks for the analyses.

* ``clean``      repeated rows, complete rows, newest restatement per key, key conflicts
* ``aggregate``  counts, sums, ratio of sums, category shares, weighted indices
* ``stats``      exact box plots and quantiles, outlier flags, column summaries, sketches
* ``ranking``    ranks, top-k, pages (plain and deduplicated), nth largest group, options
* ``reshape``    pivot with a duplicate guard, period-over-period change
* ``search``     case-insensitive search over every column
* ``series``     chart series as ordered (x, y) lists per group
* ``profile``    table shape and per-column structure
* ``query``      select / where / group / order / page in one call
"""
