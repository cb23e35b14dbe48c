"""Generic and domain table transforms; each takes and returns a lazy DataFrame."""
