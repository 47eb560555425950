"""Models trained on price bars. Fitted parameters, if any, are saved as small tables."""
