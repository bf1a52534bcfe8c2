"""Reading and writing the tables: typed earnings, delivered file lines, parameter sets, CSV."""
