"""Built-in star schemas. Adding a schema requires only a model declaration and no new load code."""
