"""Reading input and storing results."""
