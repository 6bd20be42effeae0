"""Column expressions: strict date parsing, JSON paths, text normalisation, encoders."""
