"""DataFrame -> DataFrame building blocks shared by the queries."""
