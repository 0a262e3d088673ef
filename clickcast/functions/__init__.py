"""Column expressions: cleaning, encoding helpers and split buckets."""
