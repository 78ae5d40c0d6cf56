"""Reusable DataFrame -> DataFrame operators.

* :mod:`profile`      table and column profiles
* :mod:`aggregate`    best-per-group, top-k, shares, success rates, ratios
* :mod:`reshape`      long pivots, dummy coding, multi-hot tags
* :mod:`calendar`     month calendars and monthly resampling
* :mod:`distribution` histograms, grids, density, box summaries, z-scores, correlation
* :mod:`regression`   least squares from a distributed Gram matrix
* :mod:`sampling`     seeded samples and splits
* :mod:`sets`         union, intersection, difference, tagged unions
* :mod:`recommend`    mean and content-based rating predictors
* :mod:`forest`       random forests
* :mod:`classify`     confusion matrices
"""
