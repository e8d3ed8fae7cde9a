"""Load, clean, validate and report on tsunami catalogs with Apache Spark."""
