"""Column expressions shared by the operators. All are built-in Spark expressions except the
header slug, which needs Unicode decomposition and runs on distinct header texts only."""
