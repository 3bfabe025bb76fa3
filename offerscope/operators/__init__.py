"""DataFrame-to-DataFrame operators. Each one is lazy and made of built-in Spark expressions."""
