"""DataFrame-to-DataFrame operators of the recall pipeline."""
