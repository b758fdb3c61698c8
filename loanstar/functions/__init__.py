"""Column expressions shared by every report: exact decimal metrics, label
handling and text formats."""
