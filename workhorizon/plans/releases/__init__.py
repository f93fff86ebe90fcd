"""Jobs that process raw release downloads. Each release has four workbooks and three CSV files."""
