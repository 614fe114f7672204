"""Result tables, working directories and supporting file system utilities."""
