"""Jobs over a folder of input tables: read, compute, write, return a result."""
