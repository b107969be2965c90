"""Training and evaluation of the model tables used for text annotation."""
