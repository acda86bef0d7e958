"""Column expressions shared by the jobs: text cleaning, prices and rendering."""
