"""Models trained on the archive and its delivery log."""
