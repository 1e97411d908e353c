"""Jobs composed from the operators. Each job takes ``(spark, root)`` where ``root``
is the folder holding the landed tables, and returns a DataFrame."""
