"""creatorscope: find and rank the creators who publish on a topic, on Spark.

The library reads collected search responses, a video catalogue, statistics
snapshots and crawled web pages, and turns them into ranked creator tables:
how often each channel appears in topic searches, how active and engaging it
is, whether it has a profile and posts on a professional network, and a
combined score. Every step is a DataFrame-in, DataFrame-out function built
from Spark built-ins, so Catalyst plans the whole job.

Modules:

- ``functions``: Column expressions (text normalisation, author slugs, scores).
- ``sources``: readers for the stored tables, the JSON response logs and CSV.
- ``operators``: relational building blocks (roll-ups, top-k, joins, search).
- ``plans``: the four discovery stages, their variants, and runnable jobs.
- ``streaming``: Structured Streaming ingest and keyed upsert tables.
"""

__version__ = "0.1.0"
