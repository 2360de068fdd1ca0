"""Column expression builders. Unless noted otherwise, they take and return Spark SQL strings."""
