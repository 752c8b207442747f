"""arenaflow: Spark jobs that turn stored match-API documents into typed tables and matchup statistics.

Layers:

* raw tables hold one JSON document per row as it was fetched (``sources``),
* normalized tables flatten those documents into typed rows (``plans.match``,
  ``plans.timeline``, ``plans.league``),
* matchup tables pair opposing laners and aggregate their statistics (``plans.matchup``).

Generic DataFrame operators live in ``operators`` and column functions in ``functions``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
