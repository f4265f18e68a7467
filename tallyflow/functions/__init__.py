"""Column expressions that run entirely in the JVM, on both batch and streaming DataFrames."""
