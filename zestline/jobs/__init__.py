"""Entry points: each takes a session and the folder of delivered tables and returns a DataFrame."""
