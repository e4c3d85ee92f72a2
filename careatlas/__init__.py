"""careatlas: county care-provider supply measured against older population need.

The package turns two raw provider registries (skilled nursing facilities and
home health agencies), a county boundary table, a census ZIP-area relationship
file, postal lookup replies and a demographics extract into per-county supply,
per-capita rates, quartile tiers, trend statistics and quality reports.

Every step is a Spark DataFrame transformation: Catalyst plans the work, and
the same code runs on one laptop core or a large cluster.
"""

__version__ = "0.1.0"
