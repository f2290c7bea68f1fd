"""Reading the raw feeds under fixed schemas, loading facts and writing results."""
