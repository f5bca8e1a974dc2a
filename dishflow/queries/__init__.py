"""Entry points: one function per job or report, taking a session and the
folder holding the raw source tables, returning a DataFrame."""
