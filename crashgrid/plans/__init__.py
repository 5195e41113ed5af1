"""Jobs and queries that chain the operators over a folder of input tables."""
