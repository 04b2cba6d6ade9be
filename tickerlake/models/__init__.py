"""Market data models. Global models are trained with Spark ML; per-ticker models are fitted with NumPy inside tasks."""
