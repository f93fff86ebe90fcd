"""Data for the three dashboard pages: linked filters, pie shares, sort orders and tooltips."""
