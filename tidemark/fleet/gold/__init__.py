"""The gold layer: dimensions, facts and marts, and the jobs that orchestrate the layers."""
