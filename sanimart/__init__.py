"""A Spark warehouse that relates hospital admissions to sanitation, income and investment."""
