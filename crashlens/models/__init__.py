"""MLlib models of crash outcomes."""
