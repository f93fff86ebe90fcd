"""Build the fact tables and twenty result tables from four input sheets and three lookup tables."""
