SELECT * FROM plays WHERE season IN (2024, 2025)
