"""Analyses of the compliance indicator: root causes, trends and areas for improvement."""
