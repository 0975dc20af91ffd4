"""The analyses: one function per question, each returning a lazy DataFrame."""
