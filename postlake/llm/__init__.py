"""Operators that prepare text for training language models.

Each module holds one operator over a table of texts; ``queries`` applies them
to a folder of tables.  Functions that run inside tasks travel with the job, so
workers need no copy of this package.
"""

from postlake.shipping import ship_module

ship_module(__name__)
