"""Column expressions built only from native Spark functions, so none needs a Python worker."""
