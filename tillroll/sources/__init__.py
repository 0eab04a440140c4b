"""Table schemas and typed readers/writers."""
