"""DataFrame-to-DataFrame building blocks. Keys and column names are
parameters wherever a block is useful beyond one table."""
