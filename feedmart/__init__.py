"""feedmart: a Spark warehouse for online-community listings.

Raw listing replies land in an append-only bronze table. From there the
library flattens and types every post observation, keeps the latest version
of each post, and builds a calendar dimension, a community dimension and a
daily activity fact with day-over-day and trailing-mean trends. Tables are
published only after their null, uniqueness, referential and freshness
checks pass.

Every transform is a plain ``DataFrame -> DataFrame`` function, so callers
compose them with ``df.transform`` and Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
