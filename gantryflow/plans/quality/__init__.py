"""Data quality checks for faulty devices, duplicate reads and misread plates."""
