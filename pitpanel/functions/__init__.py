"""Column expressions shared by the jobs: text, number, date and label cleaning."""
