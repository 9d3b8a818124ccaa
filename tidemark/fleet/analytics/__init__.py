"""Analytics on the history tables and star schema: timelines, costs, usage and lineage."""
