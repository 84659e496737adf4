"""End-to-end jobs. Each report is a function ``(spark, root) -> DataFrame``
reading the tables below ``root``; the composable pieces take DataFrames."""
