"""tributary: shop, text, post, graph and model analytics as Spark jobs.

Every public function composes DataFrames (or starts a Structured Streaming
query) so that Catalyst plans the work and executors run it. Paths to input
tables are always arguments; nothing here names a data folder.
"""

__all__ = ["session", "sources", "functions", "operators", "ml", "streaming", "plans"]
