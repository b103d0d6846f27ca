"""Data-quality reports on the HR inputs: column profiles, distinct values, duplicate keys and date consistency."""
