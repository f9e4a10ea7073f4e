"""Column expressions: number recognition, vector validity, distances, text formatting."""
