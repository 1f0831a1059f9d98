"""DataFrame-to-DataFrame operators. Column names are arguments; nothing is collected."""
