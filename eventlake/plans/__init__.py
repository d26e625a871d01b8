"""Jobs: each function takes ``(spark, base)``, reads the tables it needs from
``base`` and returns its result as a DataFrame."""
