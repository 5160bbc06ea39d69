"""Output sinks for tables stored on a file system or in a SQL database."""
