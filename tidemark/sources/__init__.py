"""Read sources and seeds, and write and publish tables."""
