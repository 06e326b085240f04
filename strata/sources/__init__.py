"""Reading and writing tables: staging, landing, catalog, JDBC and import marks."""
