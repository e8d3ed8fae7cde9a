"""Analytical queries over the stored tables: reports, breakdowns and estimates."""
