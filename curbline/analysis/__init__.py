"""Analytical queries on trips and reports, each implemented as a DataFrame transformation."""
