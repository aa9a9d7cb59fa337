"""loghaul: web-hosting log loads and reports on Spark.

Subpackages: `functions` (column expressions), `sources` (feed specs, readers,
the output lake), `operators` (decode, normalize, windows, plugins, ranking),
`plans` (loads and reports), `streaming` (Structured Streaming jobs).
`catalog` offers every load and report as a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
