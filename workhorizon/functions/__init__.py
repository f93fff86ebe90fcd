"""Column expressions: aggregates, growth rates, text cleaning, formatting and edit distance."""
