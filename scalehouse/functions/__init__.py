"""Column-level functions: JSON shredding, casts, cleaning rules and calendars."""
