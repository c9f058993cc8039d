"""reelsim: item-to-item collaborative filtering for movie ratings on Spark.

The batch side turns a rating history and a catalog into a model: the average
rating of every catalogued movie and, for each popular movie, its most similar
movies by the Jaccard similarity of their rater sets.  The streaming side keeps
each registered user's watch history from a stream of rating messages and
refreshes a short list of the best-rated similar movies the user has not seen.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans the whole job and nothing passes through the
Spark driver.

Layout:

- ``reelsim.functions``  column expressions: text validation, CSV fields, scores
- ``reelsim.sources``    table readers, upload and message parsing, the table store
- ``reelsim.operators``  the relational steps of training and scoring
- ``reelsim.plans``      whole jobs over a folder of tables
- ``reelsim.streaming``  the Structured Streaming recommendation service
"""

__version__ = "0.1.0"
