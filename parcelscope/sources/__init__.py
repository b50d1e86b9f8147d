"""Reading the raw lake, checkpoints and databases, and writing snapshots."""
