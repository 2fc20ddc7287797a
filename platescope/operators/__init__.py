"""DataFrame -> DataFrame analysis steps, each a plain Spark transformation."""
