"""Jobs: whole computations over a folder of tables or over delivered files."""
